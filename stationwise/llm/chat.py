"""Chat conversations as training texts, with DataFrame operations only.

A conversation's rows are collected, sorted by turn, and merged where one role
speaks several times in a row. Every piece of the result says whether a model
learns from it. Control strings inside what people wrote are escaped, so nobody
can end a turn or start another from within a text, and the exact conversation
can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """Control strings around the turns, and which roles a model learns to speak.

    A run of turns of one role reads ``start`` role ``says`` text ``next`` text
    ``end``. ``foreign`` are control strings of other templates that texts must
    not contain unescaped either. No control string may hold a backslash, hold
    another one or end as another one begins, or escaping could not be undone.
    """

    start: str = "<|im_start|>"
    says: str = "<|im_sep|>"
    next: str = "<|im_next|>"
    end: str = "<|im_end|>"
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks = self.marks
        for a in marks:
            meets = any(a.endswith(b[:n]) for b in marks for n in range(1, len(b) + (a != b)))
            if len(a) < 2 or ESCAPE in a or meets or any(a in b for b in marks if a != b):
                raise ValueError(f"the control string {a!r} can't be told from others")

    @property
    def marks(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((self.start, self.says, self.next, self.end, *self.foreign)))

    def _pattern(self, one: str) -> str:
        """The first character of every control string, however often escaped; ``one`` says what of it to match."""
        rests: dict[str, list[str]] = {}
        for mark in self.marks:
            rests.setdefault(mark[0], []).append(re.escape(mark[1:]))
        return "|".join(one.format(first=re.escape(c), rest=rf"(?=\\*(?:{'|'.join(r)}))") for c, r in rests.items())

    def escaped(self, text: Column) -> Column:
        """``text`` with a backslash after the first character of each control string, however many are there already."""
        return F.regexp_replace(text, F.lit(self._pattern("{first}{rest}")), F.lit(r"$0\\"))

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._pattern(r"(?<={first})\\{rest}")), F.lit(""))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def merged_turns(turns: Column) -> Column:
    """Runs of neighbouring turns of one role: structs of ``role`` and ``texts``, from sorted structs with ``role`` and ``text``."""
    begins = F.filter(F.sequence(F.lit(0), F.size(turns) - 1),
                      lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))

    def runs(starts: Column) -> Column:
        return F.transform(starts, lambda at, i: F.struct(
            F.get(turns, at)["role"].alias("role"),
            F.slice(turns, at + 1, F.coalesce(F.get(starts, i + 1), F.size(turns)) - at)["text"].alias("texts")))

    return named(begins, runs)


def format_chats(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, structs of ``text`` and ``learn``.

    The segments in order are the training text; a model learns from those with
    ``learn``, which are the texts of the template's learned roles without any
    control string. Needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Rows of one turn follow each other by role and text, a
    missing turn comes first, a missing role or text is empty, and repeated rows
    stay repeated. A row without ``conv_id`` is a conversation of its own,
    together with its exact repeats. A conversation becomes one row, so its
    texts must fit in memory together.
    """
    turns = rows.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    stray = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    turns = turns.select("conv_id", stray.alias("stray"), F.struct(
        "turn", template.escaped(F.col("role")).alias("role"), template.escaped(F.col("text")).alias("text")).alias("row"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def written(run: Column) -> Column:
        opened = F.concat(F.lit(template.start), run["role"], F.lit(template.says))
        learned = run["role"].isin([*template.learned_roles])
        texts = F.transform(run["texts"], lambda text, i: F.array(
            segment(F.when(i == 0, opened).otherwise(F.lit(template.next)), F.lit(False)), segment(text, learned)))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(template.end), F.lit(False))))

    segments = named(F.sort_array("turns"), lambda t: F.flatten(F.transform(merged_turns(t), written)))
    return (turns.groupBy("conv_id", "stray").agg(F.collect_list("row").alias("turns"))
            .select("conv_id", segments.alias("segments")))


def training_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All that a model learns from, as it was written, with nothing between the texts."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: template.unescaped(s["text"])), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The conversation's turns, structs of ``role`` and ``text`` as they were written, from its training text."""

    def parts(text: Column, mark: str) -> Column:
        return F.split(text, re.escape(mark), -1)

    def turns(run: Column) -> Column:
        role_and_texts = parts(F.substring(run, len(template.start) + 1, 2 ** 31 - 1), template.says)
        return named(role_and_texts, lambda p: F.transform(parts(p[1], template.next), lambda text: F.struct(
            template.unescaped(p[0]).alias("role"), template.unescaped(text).alias("text"))))

    runs = F.filter(parts(formatted, template.end), lambda run: run != "")
    return F.flatten(F.transform(runs, turns))


def chat_digests(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Fingerprints of formatted conversations, read back from their training text, to compare with what was put in.

    Per conversation: ``n_turns``, ``turns_sha256`` (each turn's role and text
    with a line feed after each), ``loss_chars`` and ``loss_sha256`` of what a
    model learns from, and ``formatted_chars``, all lengths in code points.
    """
    formatted = format_chats(rows, template).select(
        "conv_id", training_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments"), template).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.select("*", read_turns(F.col("formatted"), template).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
