"""Document fingerprints by winnowing.

Every run of ``gram`` words gets a hash. Of each ``window`` consecutive hashes the smallest
is kept, the rightmost one on ties, together with its position. Two texts that share a run of
``window + gram - 1`` words therefore always share a fingerprint entry, wherever the run
stands. About two in ``window + 1`` hashes are kept.

A selected entry is one long: 31 bits of the hash, then 32 bits that fall with the position.
The minimum of such values is the smallest hash with the rightmost position, so the window
minimum needs no comparison function, and is found by doubling: minima of 2, 4, 8 ... hashes.

Defined cases: a NULL text is an empty one. A text without words has no entries. A text with
fewer than ``gram`` words is one gram. Fewer than ``window`` grams form one window. Equal texts
have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.text import full_text, let, words

GRAM, WINDOW = 3, 8
_POSITIONS = 2**32


def _window_minima(values: Column, window: int) -> Column:
    """Minimum of each ``window`` consecutive values; one value if there are fewer."""
    def widen(minima: Column, width: int) -> Column:
        if width == window:
            return minima
        step = min(width, window - width)
        return let(F.zip_with(minima, F.slice(minima, step + 1, F.size(minima)), lambda a, b: F.least(a, b)),
                   lambda wider: widen(wider, width + step))

    return F.slice(widen(values, 1), 1, F.greatest(F.lit(1), F.size(values) - window + 1))


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Selected entries in text order; read them with ``entry_hashes`` and ``entry_positions``."""
    def selected(tokens: Column) -> Column:
        packed = F.transform(
            F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(tokens) - gram)),
            lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(tokens, i + k) for k in range(gram)]), 33) * _POSITIONS
            + (_POSITIONS - 1 - i))
        return F.when(F.size(tokens) == 0, F.array().cast("array<bigint>")).otherwise(
            let(packed, lambda values: F.array_distinct(_window_minima(values, window))))

    return let(words(text), selected)


def entry_hashes(entries: Column) -> Column:
    return F.transform(entries, lambda e: F.shiftright(e, 32).cast("int"))


def entry_positions(entries: Column) -> Column:
    """Word offset of each selected gram."""
    return F.transform(entries, lambda e: _POSITIONS - 1 - e.bitwiseAND(F.lit(_POSITIONS - 1)))


def likeness(left: Column, right: Column) -> Column:
    """Shared part of two hash sets (Jaccard), 1 for two empty ones."""
    return let(F.size(F.array_union(left, right)), lambda union: F.when(union == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(left, right)) / union))


def with_next(docs: DataFrame, key: str, columns: list[str], buckets: int) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next larger key; the last row gets the first's.

    Rows are dealt into key ranges. The row that opens a range also goes, as a guest, to the end
    of the range before it, so every range finds its successor without a global sort. Only the
    range bounds, at most ``buckets`` keys, pass through the driver. Ties are ordered by the given columns;
    NULL keys come first.
    """
    spark = docs.sparkSession
    shares = [i / buckets for i in range(1, buckets)] or [0.5]
    found = docs.agg(F.min(key).alias("first"), F.percentile_approx(key, shares, 10 * buckets).alias("cuts")).first()
    cuts = sorted({found.first, *found.cuts}) if found.cuts else []
    bounds = F.lit(cuts) if cuts else F.array().cast("array<bigint>")
    last = max(len(cuts), 1)
    own = F.greatest(F.lit(1), F.size(F.filter(bounds, lambda b: b <= F.col(key))))
    opens = F.array_contains(bounds, F.col(key)) if cuts else F.lit(False)
    nulls = docs.where(F.col(key).isNull()).limit(1).count() if spark else 0
    if nulls:  # NULL keys open the first range
        first_row = F.col(key).isNull()
        opens = (F.coalesce(opens, F.lit(False)) & (F.col(key) != found.first)) | first_row if cuts else first_row
    guest = F.when(own == 1, F.lit(last)).otherwise(own - 1)
    ranged = docs.withColumn("__place", F.explode(F.when(
        opens, F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                       F.struct(guest.alias("range"), F.lit(True).alias("guest")))
    ).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))))
    order = Window.partitionBy("__place.range").orderBy("__place.guest", F.col(key).asc_nulls_first(), *columns)
    return (ranged.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("__place.guest")).drop("__place"))


def edited_texts(text: Column, following: Column) -> Column:
    """The text with its last quarter of characters replaced by as many from the start of another text."""
    quarter = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - quarter), F.substring(following, F.lit(1), quarter))


def fingerprint_edits(docs: DataFrame, buckets: int = 64) -> DataFrame:
    """How well fingerprints survive an edit: each document against its edited text and against the next document.

    Returns doc_id, n_chars, edited_sha256, both fingerprints (hashes in text order) and their likeness.
    """
    own = docs.select("doc_id", full_text(F.col("text")).alias("text")).withColumn(
        "hashes", entry_hashes(winnow(F.col("text"))))
    paired = with_next(own, "doc_id", ["text", "hashes"], buckets)
    edited = paired.withColumn("edited", edited_texts(F.col("text"), F.col("next_text"))).withColumn(
        "edited_hashes", entry_hashes(winnow(F.col("edited"))))
    return edited.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join(F.col("hashes").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited_hashes").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
