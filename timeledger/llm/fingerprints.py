"""Fingerprints of documents that show where two versions differ: Merkle trees over their text.

Lines are the sections of a text, and the pieces between full stops in them (32 characters
at most) its paragraphs.  A section is hashed from its paragraphs' hashes, the root from the
sections'.  Equal roots mean equal texts; otherwise only sections with different hashes
need a look, and in these the paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = "[^.!?]{1,32}|[.!?]+"


def merkle_tree(text: Column) -> Column:
    """An array with one array of paragraph hashes for each section; a null text counts as empty."""
    hashes = lambda line: F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), hashes)


def _digits(number: Column, size: int) -> Column:
    return F.lower(F.right(F.lpad(F.hex(number), 16, "0"), F.lit(size)))


def fingerprint(tree: Column) -> Column:
    """A tree as text: 16 hex digits of the root, then for each section ``/``, 8 digits of its own and 8 of each paragraph."""
    section = lambda pieces: F.concat(
        F.lit("/"), _digits(F.xxhash64(pieces), 8), F.array_join(F.transform(pieces, lambda piece: _digits(piece, 8)), "")
    )
    root = F.xxhash64(F.transform(tree, lambda pieces: F.xxhash64(pieces, F.size(pieces))), F.size(tree))
    return F.concat(_digits(root, 16), F.array_join(F.transform(tree, section), ""))


def likeness(one: Column, other: Column) -> Column:
    """How much of two trees is alike, from 0 to 1.

    The larger of two shares: of different paragraphs that both have, wherever they stand, and of
    paragraphs that are equal at the same place.  Equal trees give 1, also those of empty texts.
    """
    a, b = F.flatten(one), F.flatten(other)
    both = 2 * F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)), F.lit(1))
    in_place = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda same: same))
    in_place = in_place / F.greatest(F.size(a), F.size(b), F.lit(1))
    return F.when(one == other, 1.0).otherwise(F.greatest(both, in_place))


def changed_sections(one: Column, other: Column) -> Column:
    """The numbers (from 0) of the sections in ``other`` that ``one`` doesn't have at that place."""
    differs = F.zip_with(one, other, lambda x, y: ~x.eqNullSafe(y))
    return F.filter(F.transform(differs, lambda new, i: F.when(new, i)), lambda i: i.isNotNull() & (i < F.size(other)))
