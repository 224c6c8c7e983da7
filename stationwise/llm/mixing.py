"""Mixing sources to target weights, with DataFrame operations only.

Each source's documents are laid end to end and cut into blocks of equally many
words. The mix is a row of slots, a block each, in shards. Every shard draws how
many of its slots each source gets; a source's slots walk through its blocks in
a pseudorandom order, so a repeat comes only after every block had its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.llm.common import WORD, read_table, staged

BLOCK_WORDS = 64
SHARD_SLOTS = 4096
RUN_DOCUMENTS = 5_000
SHUFFLE_ROUNDS = 24
STRETCH = 8_192
KEY = ["doc_id", "text_key", "source"]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most_repeats: int = 2) -> DataFrame:
    """Words to take from each source, from ``source`` and ``source_size``; one row per source.

    Sources in code point order, a missing name last, get ``weights`` in turn
    and divide ``share`` times all words by them. A target stops at
    ``most_repeats`` times its source's size; what is above goes to the others
    by weight. Sorted by how soon they reach that limit, the sources that stop
    come first, so running sums give the level at which the rest settles.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1)
    limit = F.col("source_size") * most_repeats
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    soonest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everyone) * share - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
             / F.sum("weight").over(rest))
    stops = level * F.col("weight") >= limit
    # The first source that doesn't stop sets the level for itself and all after it; it is the highest among those.
    settled = F.max(F.when(~stops, level)).over(everyone)
    return (sizes.withColumn("weight", weight).withColumn("level", settled)
            .select(*sizes.columns, F.least(limit.cast("double"), F.coalesce(
                F.col("level") * F.col("weight"), limit.cast("double"))).alias("target")))


def shuffled(index: Column, size: Column, *keys: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. ``size`` - 1 sends ``index``; ``keys`` choose the permutation.

    A swap-or-not shuffle: each round pairs the positions up by a random sum
    and swaps a pair, or not, by a hash of its larger position.
    """
    rounds = F.array(*[F.pmod(F.xxhash64(F.lit(r), *keys), size) for r in range(SHUFFLE_ROUNDS)])

    def swap(at: Column, offset: Column) -> Column:
        other = F.pmod(offset - at, size)
        return F.when(F.xxhash64(F.greatest(at, other), offset, *keys) % 2 == 0, other).otherwise(at)

    return F.aggregate(rounds, index.cast("long"), swap)


def measured(docs: DataFrame) -> DataFrame:
    """One row per document with its ``KEY`` and its ``size`` in words; ``copy`` numbers rows that share the key."""
    sizes = docs.select(*row_key(), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    return (sizes.groupBy(*KEY).agg(F.max("size").alias("size"), F.count(F.lit(1)).alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies"))


def row_key() -> list[Column]:
    return [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.col("source")]


def joined_by_key(rows: DataFrame, others: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, which may be missing, and keep those of ``rows``."""
    others = others.withColumnsRenamed({k: f"other_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys]
    return rows.join(others, same, how).drop(*(f"other_{k}" for k in keys))


def laid_end_to_end(docs: DataFrame) -> DataFrame:
    """Add ``first_word``: the words of the same source before each document, in a fixed pseudorandom order.

    One source may hold a large share of all documents, so positions are summed
    within runs of about ``RUN_DOCUMENTS`` documents and the runs' totals are added up.
    """
    runs = F.ceil(F.col("source_docs") / RUN_DOCUMENTS)
    docs = docs.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_key", "copy"), runs))
    earlier = Window.partitionBy("source_key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = (docs.groupBy("source_key", "run").agg(F.sum("size").alias("run_size"))
              .select("source_key", "run", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("run_start")))
    within = (Window.partitionBy("source_key", "run").orderBy("doc_id", "text_key", "copy")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (docs.withColumn("in_run", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(before, ["source_key", "run"])
            .withColumn("first_word", F.col("run_start") + F.col("in_run")).drop("run", "run_start", "in_run"))


def mix_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix: one row per slot with its ``shard``, ``slot``, ``source_key``, ``lap`` and ``block``.

    One permutation deals all slots to the sources. That draws each shard's
    source counts from the multinomial distribution of the target weights, given
    that the totals over all shards meet the targets. ``lap`` counts how often
    the source had used all its blocks before.
    """
    order = Window.orderBy("source_key")
    counted = (sources.filter("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
               .filter("slots > 0")
               .withColumn("first_slot", F.sum("slots").over(order) - F.col("slots"))
               .withColumn("all_slots", F.sum("slots").over(Window.partitionBy())))
    # A source's slots are listed in stretches, so that a large source spreads over many tasks.
    stretch = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(STRETCH).cast("long")))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = counted.withColumn("start", stretch).repartition(tasks, "source_key", "start")
    turns = F.sequence(F.col("start"), F.least(F.col("start") + STRETCH, F.col("slots")) - 1)
    slots = stretches.withColumn("turn", F.explode(turns)).withColumn("lap", F.floor(F.col("turn") / F.col("blocks")))
    place = shuffled(F.col("first_slot") + F.col("turn"), F.col("all_slots"))
    block = shuffled(F.col("turn") % F.col("blocks"), F.col("blocks"), F.col("source_key"), F.col("lap"))
    mixed = (slots.select(place.alias("place"), "source_key", "lap", block.alias("block"))
             .select(F.floor(F.col("place") / shard_slots).alias("shard"), (F.col("place") % shard_slots).alias("slot"),
                     "source_key", "lap", "block"))
    # Written down, its real size is known when it is joined; seen from the few sources it looks small.
    return staged(mixed, "mix_slots")


def plan_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their place in their source, and the sources with size and target."""
    rows = staged(measured(docs), "document_sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    key = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = staged(source_targets(totals).withColumn("source_key", key), "source_targets")
    placed = joined_by_key(rows, sources, ["source"])
    return staged(laid_end_to_end(placed), "document_places"), sources


def taken_parts(placed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of each document: a row per slot and document in its block.

    ``skip`` words of the document come before the part and ``words`` are taken.
    """
    first, end = F.col("first_word"), F.col("first_word") + F.col("size")
    covered = F.sequence(F.floor(first / block_words), F.floor((end - 1) / block_words))
    parts = placed.filter("size > 0").withColumn("block", F.explode(covered))
    start = F.greatest(first, F.col("block") * block_words)
    stop = F.least(end, (F.col("block") + 1) * block_words)
    return (parts.select(*KEY, "copy", "source_key", "block", (start - first).alias("skip"), (stop - start).alias("words"))
            .join(slots, ["source_key", "block"]))


def mix(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: its words ``taken`` and the ``places`` where they stand.

    A place is a ``shard`` and ``slot`` of the mix with the number of ``words``
    that it takes after the document's first ``skip``. Needs ``doc_id``,
    ``text`` and ``source``; other columns are ignored. A missing or blank text
    has no words, and nothing is taken of it or of a source without any.
    Documents without a source form one of their own. A repeated row is a
    document like any other.
    """
    placed, sources = plan_mix(docs)
    places = F.sort_array(F.collect_list(F.struct("shard", "slot", "skip", "words"))).alias("places")
    taken = taken_parts(placed, mix_slots(sources)).groupBy(*KEY, "copy").agg(F.sum("words").alias("taken"), places)
    nothing = F.array().cast(taken.schema["places"].dataType)
    return joined_by_key(placed, taken, [*KEY, "copy"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source",
        F.coalesce("places", nothing).alias("places"))


def unbroken_runs(parts: str) -> Column:
    """Join sorted parts, structs of ``skip`` and ``stop``, wherever one begins at the word at which the last one stops."""
    begins = F.filter(parts, lambda p, i: ~F.get(parts, i - 1)["stop"].eqNullSafe(p["skip"]))
    ends = F.filter(parts, lambda p, i: ~F.get(parts, i + 1)["skip"].eqNullSafe(p["stop"]))
    return F.zip_with(begins, ends, lambda b, e: F.struct(b["skip"].alias("skip"), e["stop"].alias("stop")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    Each row holds an unbroken run of a document's words with the white space
    after each. A lap that leaves out blocks of a document thus has a row for
    every stretch between them; ``n_chars``, if there is one, is counted anew.
    Documents without words have no row. Missing values and repeated rows are
    as in :func:`mix`; what repeats id, text and source shares other columns too.
    """
    placed, sources = plan_mix(docs)
    taken = (taken_parts(placed, mix_slots(sources)).groupBy(*KEY, "copy", "lap")
             .agg(F.array_sort(F.collect_list(F.struct("skip", (F.col("skip") + F.col("words")).alias("stop")))).alias("parts"))
             .select(*KEY, unbroken_runs("parts").alias("runs")))
    words = F.regexp_extract_all(F.col("row.text"), F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    # The text falls into words once; the outer transform gives them a name.
    kept = F.transform(F.array(words), lambda w: F.transform("runs", lambda r: F.array_join(
        F.slice(w, r["skip"].cast("int") + 1, (r["stop"] - r["skip"]).cast("int")), "")))[0]
    # Within a struct, the documents' columns can't clash with those of the mix.
    rows = docs.select(*row_key(), F.struct("*").alias("row")).dropDuplicates(KEY)
    mixed = joined_by_key(rows, taken, KEY).select("row", F.explode(kept).alias("text"))
    anew = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        anew["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mixed.select([anew.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1, 2 takes from each document."""
    return mix(read_table(spark, tables_dir, "documents"))
