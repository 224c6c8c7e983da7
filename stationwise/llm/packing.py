"""Best-fit packing of documents into training sequences, planned on the length histogram.

Which document fills a gap does not matter, only its length does. So the plan
is made on counts: at most one count per possible length, whatever the size of
the corpus. Documents then take the planned slots by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.llm.common import read_table, staged, texts
from stationwise.llm.tokens import shared_encoder

PIECE_COLUMNS = "doc_id long, piece int, start long, length int, ids_crc32 long"
PLAN_COLUMNS = "length int, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"
RANK_GROUP = 10_000


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, separator: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenize every document, end it with ``separator`` and cut it into pieces of ``capacity`` tokens.

    Only documents above ``capacity`` have more than one piece. An empty or
    missing text is the separator alone. ``keep_ids`` adds the tokens themselves.
    """
    end = separator.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            rows: list[list] = [[] for _ in range(5 + keep_ids)]
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.ids(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row = (doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part), part)
                    for column, value in zip(rows, row):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], names[:len(rows)])

    return texts(docs).mapInArrow(cut, PIECE_COLUMNS + (", ids binary" if keep_ids else ""))


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over counts of lengths.

    Each length, longest first, goes where it leaves the least room. Sequences
    with equal room are handled as one run, so the plan has few rows even for
    billions of pieces. A row says: the pieces of ``length`` ranked from
    ``first_rank`` up to ``end_rank`` fill the sequences from ``first_sequence``
    on, ``per_sequence`` in each, from ``first_offset`` on.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    room: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences; sorted
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(room, (length, -1, -1))
            if at == len(room):
                new = -(-left // (capacity // length))
                insort(room, (capacity, opened, new))
                opened += new
                at = bisect_left(room, (length, -1, -1))
            free, first, number = room.pop(at)
            each = min(free // length, left)
            used = min(number, left // each)
            plan.append((length, rank, rank + used * each, first, each, capacity - free))
            rank, left = rank + used * each, left - used * each
            if free > each * length:
                insort(room, (free - each * length, first, used))
            if number > used:
                insort(room, (free, first + used, number - used))
    return plan


def ranked_by_length(pieces: DataFrame, group_rows: int = RANK_GROUP) -> DataFrame:
    """Number the pieces of each length from 0.

    A length may be held by a large share of all pieces, so they are numbered in
    groups of about ``group_rows`` and the groups' sizes are added up first.
    """
    groups = max(1, pieces.count() // group_rows)
    pieces = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    before = (pieces.groupBy("length", "rank_group").count()
              .select("length", "rank_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("rank", F.row_number().over(within) - 1)
            .join(before, ["length", "rank_group"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("before", "rank_group"))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence and an offset in it; the offsets of a sequence have no gaps.

    Expects pieces of 1 to ``capacity`` tokens. Rows that repeat a piece are
    packed as often as they occur.
    """
    pieces = staged(pieces, "token_pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(plan_best_fit(counts, capacity), PLAN_COLUMNS)
    turn = F.col("rank") - F.col("first_rank")
    slots = (ranked_by_length(pieces).join(F.broadcast(plan), "length")
             .filter((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))))
    return slots.select(*pieces.columns,
                        (F.col("first_sequence") + F.floor(turn / F.col("per_sequence"))).alias("sequence_id"),
                        (F.col("first_offset") + turn % F.col("per_sequence") * F.col("length")).alias("offset"))


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def word_tokenizer(folder: str | None = None) -> str:
    """The lower-casing word-end vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens."""
    packed = pack(token_pieces(read_table(spark, tables_dir, "documents"), word_tokenizer()))
    return packed.withColumn("length", F.col("length").cast("long"))
