"""Find benchmark passages in a corpus by winnowing, in DataFrame operations only.

A text's fingerprints are the smallest hashes of 8 consecutive words in every 3
neighbouring ones.  Any 10 words in a row hold 3 such hashes, so each passage of
10 words or more that a document shares with a benchmark item shares a
fingerprint too: none is missed.  Fingerprint hits are extended to their
10 words, which are then compared in full.

Almost all windows of a corpus match nothing.  A bitmap of the benchmark's
fingerprints, of limited size, drops most of them inside the scan, before any
row is made of them.  A fuller bitmap lets more through to the join and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.storage import stored

WINDOW_WORDS = 10
GRAM_WORDS = 8
BITMAP_LONGS = 1 << 17

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words in lower case (A-Z only): runs of ASCII letters and digits and of all characters beyond ASCII."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def _joined(column: str, ahead: int) -> Column:
    """Hash each element together with the one ``ahead`` places on."""
    return F.transform(column, lambda h, i: F.xxhash64(h, F.get(F.col(column), i + ahead)))


def _fingerprint(size: int) -> tuple[str, int]:
    """Which hashes serve windows of ``size`` words, and how many of them a window holds."""
    gram = next(g for g in (8, 4, 2, 1) if g <= size)
    return f"gram{gram}", size - gram + 1


def _with_grams(df: DataFrame) -> DataFrame:
    df = df.withColumn("gram1", F.transform("words", lambda w: F.xxhash64(w)))
    for half in (1, 2, 4):
        df = df.withColumn(f"gram{2 * half}", _joined(f"gram{half}", half))
    return df


def _lowest(size: int, start: Column) -> Column:
    column, n = _fingerprint(size)
    hashes = [F.get(F.col(column), start + k) for k in range(n)]
    return F.least(*hashes) if n > 1 else hashes[0]


def _starts(size: int) -> Column:
    """Where windows of ``size`` words begin, from 0; none in a shorter text."""
    return F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size)).otherwise(F.array().cast("array<int>"))


def _windows(starts: Column, size: int) -> Column:
    return F.transform(
        starts,
        lambda s: F.struct(
            s.alias("start"), F.lit(size).alias("size"), _lowest(size, s).alias("fingerprint"),
            F.array_join(F.slice("words", s + 1, size), " ").alias("passage"),
        ),
    )


def benchmark_windows(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``item_id, size, fingerprint, passage`` for every window of every item; a short item is one window."""
    words = _with_grams(items.select(F.col(id_column).alias("item_id"), words_of(F.col(text_column)).alias("words")).where("size(words) > 0"))
    windows = None
    for size in range(1, WINDOW_WORDS + 1):
        own = words.where((F.size("words") == size) if size < WINDOW_WORDS else (F.size("words") >= size))
        own = own.select("item_id", F.explode(_windows(_starts(size), size)).alias("w"))
        windows = own if windows is None else windows.union(own)
    return windows.select("item_id", "w.size", "w.fingerprint", "w.passage").distinct()


def _bitmap(windows: DataFrame) -> tuple[Column, int]:
    """The benchmark's fingerprints as an array of longs, a bit each; never over ``BITMAP_LONGS`` of them."""
    longs = 1 << 10
    count = windows.count()
    while longs < BITMAP_LONGS and 4 * longs < count:
        longs *= 2
    rows = (
        windows.groupBy(F.pmod(F.shiftright("fingerprint", 6), F.lit(longs)).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits"))
        .collect()
    )
    bits = [0] * longs
    for row in rows:
        bits[row["at"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, bits))), ",").cast("array<long>"), longs


def find_contamination(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """How much of each document occurs in benchmark items.

    Returns ``doc_id, n_words, n_hit, n_items, items, contaminated`` for every
    row of ``docs``.  A word is hit when it lies in 10 consecutive words that
    an item also has; an item of fewer words is hit as a whole.  ``items``
    lists the ids of such items, sorted as strings.  Null and empty texts have no
    words, and items without words match nothing.  Repeated rows each get their own result.
    """
    windows = stored(benchmark_windows(items, item_id_column, item_text_column), "benchmark-windows")
    bits, longs = _bitmap(windows)
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # ten at most

    def likely(size: int) -> Column:
        def held(start: Column) -> Column:
            low = _lowest(size, start)
            return F.getbit(F.get(bits, F.pmod(F.shiftright(low, 6), F.lit(longs)).cast("int")), low.bitwiseAND(63).cast("int")) == 1
        return F.filter(_starts(size), held)

    words = _with_grams(docs.select(F.col(id_column).alias("doc_id"), words_of(F.col(text_column)).alias("words")))
    found = F.flatten(F.array(*(_windows(F.col(f"starts{s}"), s) for s in sizes))) if sizes else F.lit(None).cast("array<struct<start:int,size:int,fingerprint:long,passage:string>>")
    scanned = stored(
        words.withColumns({f"starts{s}": likely(s) for s in sizes}).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.greatest(F.size("words"), F.lit(0)), F.lit(0)).cast("long").alias("n_words"), found.alias("found")
        ),
        "likely-windows",
    )
    hits = stored(
        scanned.select("row", F.explode("found").alias("w")).select("row", "w.*")
        .join(windows.select("fingerprint", "size", "passage").distinct(), ["fingerprint", "size", "passage"]),
        "shared-windows",
    )
    covered = hits.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("size") - 1))))).cast("long").alias("n_hit")
    )
    named = (
        hits.select("row", "fingerprint", "size", "passage").distinct()
        .join(windows, ["fingerprint", "size", "passage"]).select("row", F.col("item_id").cast("string").alias("item")).distinct()
        .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    per_row = covered.join(named, "row", "left")
    return scanned.select("row", "doc_id", "n_words").join(per_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
