"""Document fingerprints from closed syncmers, in DataFrame functions only.

Words are hashed, and so is each pair of neighbouring words (an s-mer).  A run
of ``K`` words is a closed syncmer if the smallest of its pair hashes is the
first or the last.  Whether a run is chosen depends on its own words alone, so
an edit moves no anchor outside the runs it touches.

One anchor in ``EVERY``, picked by its hash, begins a new part of the text.  The
fingerprint holds a hash of the words of every part, in order: whatever
changes in a text changes its fingerprint, and what two texts have in common
gives equal parts, wherever it stands in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 4           # words of a syncmer; its inner substrings are word pairs
EVERY = 4       # anchors to a part, on average
DIGITS = 12     # hexadecimal digits of a part's hash


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def part_starts(hashes: Column) -> Column:
    """Where the parts of a text begin, from 0, given the hashes of its words."""
    def chosen(pairs: Column) -> Column:
        def begins(i: Column) -> Column:
            inner = [F.get(pairs, i + j) for j in range(K - 1)]
            return (F.least(inner[0], inner[-1]) <= inner[1]) & (F.pmod(F.xxhash64(*inner), F.lit(EVERY)) == 0)

        return F.filter(F.sequence(F.lit(1), F.size(pairs) - (K - 1)), begins)

    pairs = F.zip_with(F.slice(hashes, 1, F.size(hashes) - 1), F.slice(hashes, 2, F.size(hashes) - 1), lambda a, b: F.xxhash64(a, b))
    return F.concat(F.array(F.lit(0)), F.when(F.size(hashes) > K, _let(pairs, chosen)).otherwise(F.array().cast("array<int>")))


def text_parts(text: Column) -> Column:
    """The parts of a text in order, as an array of ``(start, mark)``: the number
    of words before a part and the hash of its words.  A text without words,
    or null, has none."""
    def parts(hashes: Column) -> Column:
        def cut(starts: Column) -> Column:
            return F.transform(starts, lambda start, i: F.struct(start.alias("start"), F.shiftrightunsigned(F.xxhash64(F.slice(
                hashes, start + 1, F.coalesce(F.get(starts, i + 1), F.size(hashes)) - start)), 64 - 4 * DIGITS).alias("mark")))

        return F.when(F.size(hashes) > 0, _let(part_starts(hashes), cut))

    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    return F.coalesce(_let(F.transform(words, lambda w: F.xxhash64(w)), parts), F.array().cast("array<struct<start: int, mark: bigint>>"))


def as_text(marks: Column) -> Column:
    """The parts' hashes as hexadecimal numbers of equal width, joined."""
    return F.array_join(F.transform(marks, lambda h: F.lpad(F.lower(F.hex(h)), DIGITS, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of all distinct parts of two texts that both have, from 0 to 1;
    1 for two texts without words."""
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, starts)`` of every row: the hashes of the text's
    parts, and how many words come before each.  Null texts are empty."""
    parts = docs.select("doc_id", F.explode(F.array(text_parts(F.col("text")))).alias("parts"))
    return parts.select("doc_id", as_text(F.col("parts.mark")).alias("fingerprint"), F.col("parts.start").alias("starts"))
