"""Document fingerprints: every shingle hash below a fixed share of the hash range.

The threshold is the same for all documents, so a sketch grows with its document, the sketch
of joined documents is the union of theirs, and the share of one sketch found in another
estimates how much of one document lies in the other, however unequal their lengths.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column

from tillwise.llm.shingles import SHINGLE_WORDS, shingle_hashes

#: One shingle in so many is kept.
SCALE = 8


def sketch(text: Column, scale: int = SCALE, size: int = SHINGLE_WORDS) -> Column:
    """Ascending distinct shingle hashes below 2^63 / scale.

    A text with words always keeps its smallest hash, so that short texts have a sketch too.
    A null, empty or blank text has an empty one."""
    threshold = F.lit(2**63 // scale)

    def keep(hashes: Column) -> Column:
        low = F.filter(hashes, lambda h: h < threshold)
        least = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
        return F.when(F.size(low) > 0, F.sort_array(F.array_distinct(low))).otherwise(least)

    # Through an array of one, so that the hashes are computed once a row.
    return F.transform(F.array(shingle_hashes(text, size)), keep)[0]


def merge(sketches: Column) -> Column:
    """The sketch of several documents together, from an array of their sketches."""
    return F.sort_array(F.array_distinct(F.flatten(sketches)))


def fingerprint(hashes: Column) -> Column:
    """A sketch as one string: its hashes in hexadecimal, with a dot between them."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ".")


def containment(part: Column, whole: Column) -> Column:
    """Estimated share (0 to 1) of one document's shingles that another has, from sketches.

    Two empty sketches are alike (1); an empty and a filled one are not (0)."""
    both = F.size(F.array_intersect(part, whole))
    return F.when(F.size(part) > 0, both / F.size(part)).otherwise((F.size(whole) == 0).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Containment of the smaller sketch in the larger one; the same either way round."""
    both, smaller = F.size(F.array_intersect(a, b)), F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, both / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))
