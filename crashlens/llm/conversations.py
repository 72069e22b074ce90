r"""Conversations as training samples of a bounded number of tokens.

A turn is written as `### Role: text`, then a line `</turn>`. Where a text holds such a
mark itself, a backslash goes before it and before the backslashes in front of it, so
that reading a sample back gives the very text. Samples are windows over a
conversation: prefix sums of its turns' tokens choose how many whole turns fit. Each
window repeats the system turn and some history, and the loss mask covers only the
texts of the assistant that are new in it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

HEAD, END = r'### (?:[A-Z][a-z_]*|"(?:[^"\\]|\\.)*"): ', "\n</turn>\n"
MARK = r'\\*(?:### (?:[A-Z][a-z_]*: |")|</turn>)'
TURN = re.compile(f"({HEAD})(.*?){END}", re.DOTALL)
# Splits a text before the vocabulary's merges are applied, as byte-level vocabularies expect.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAMPLE = pa.schema([
    ("conv_id", pa.int64()), ("block", pa.int64()), ("sample", pa.int64()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("repeated", pa.int64()),
    ("tokens", pa.int64())])
DIGEST = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
BLOCK = 1024  # turn numbers that one task formats in a row
SYSTEM, HISTORY, NEW = 0, 1, 2


def read_rows(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    """The rows of a task's batches, one at a time."""
    return (tuple(value.as_py() for value in row) for batch in batches for row in zip(*(batch[name] for name in names)))


def write_rows(rows: Iterable[tuple], schema: pa.Schema, values: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about `values` characters and other values."""
    held, size = [], 0
    for row in chain(rows, [None]):
        if row:
            held.append(row)
            size += sum(len(value) if isinstance(value, str) else 1 for value in row)
        if held and (size > values or not row):
            columns = [pa.array(column, kind) for column, kind in zip(zip(*held), schema.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
            held, size = [], 0


def escape(text: str) -> str:
    """`text` with a backslash before every control string."""
    return re.sub(f"({MARK})", r"\\\1", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return re.sub(rf"\\({MARK})", r"\1", text)


def write_head(role: str) -> str:
    """The mark that opens a turn; unusual role names are quoted."""
    return f"### {role.capitalize() if re.fullmatch('[a-z][a-z_]*', role) else json.dumps(role)}: "


def read_turns(sample: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a sample."""
    for head, text in TURN.findall(sample):
        name = head[4:-2]
        yield json.loads(name) if name[0] == '"' else name.lower(), unescape(text)


class Turn(NamedTuple):
    text: str
    tokens: int
    start: int  # of the part that is learned; `end` is equal where there is none
    end: int


def token_counter(ranks: bytes, slice_chars: int = 100_000) -> Callable[[str], int]:
    """Counts the tokens of a text under a vocabulary of `token rank` lines.

    Texts are counted in slices, which bounds the time and depth of splitting them;
    a longer text may count some more tokens where it is cut.
    """
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("turns", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    return lambda text: sum(len(encoding.encode_ordinary(text[i:i + slice_chars]))
                            for i in range(0, len(text), slice_chars))


def windows(turns: Iterable[tuple[int, str, str]], count: Callable[[str], int], budget: int,
            history: int) -> Iterator[tuple]:
    """Samples (text, loss, repeated, tokens) of one conversation's (kind, role, text) turns in order.

    Holds no more turns at a time than fit into one sample.
    """
    system, held, sums = None, [], [0]  # sums[i]: tokens before the i-th turn held
    first, leads = 0, False  # the first new turn; whether the system turn is itself among the new ones

    def sample() -> tuple:
        parts = [system] * (system is not None) + held
        repeated, at, loss = len(parts) - len(held) + first, 0, []
        for i, turn in enumerate(parts):
            if i >= repeated and turn.end > turn.start:
                loss.append({"start": at + turn.start, "end": at + turn.end})
            at += len(turn.text)
        return "".join(turn.text for turn in parts), loss, repeated, sum(turn.tokens for turn in parts)

    for i, (kind, role, text) in enumerate(turns):
        head, body = write_head(role), escape(text)
        whole = head + body + END
        turn = Turn(whole, count(whole), len(head), len(head) + len(body) * (role == "assistant"))
        if kind == SYSTEM:
            system = turn
            continue
        room = budget - (system.tokens if system else 0)
        if kind == NEW and len(held) > first and sums[-1] - sums[0] + turn.tokens > room:
            yield sample()
            if leads:
                system, leads = held.pop(0), False
                sums.pop(0)
                room = budget - system.tokens
            first = len(held)
        if first == len(held):
            reach = sums[-1] - max(min(history, room - turn.tokens * (kind == NEW)), 0)
            start = bisect_left(sums, reach)
            del held[:start], sums[:start]
            first = len(held) + (kind == HISTORY)
        leads |= i == 0 and role == "system"
        held.append(turn)
        sums.append(sums[-1] + turn.tokens)
    if len(held) > first:
        yield sample()


def blocks_with_context(conversations: DataFrame, history_turns: int) -> DataFrame:
    """Turns dealt into blocks of `BLOCK` turn numbers, each with the context that it repeats.

    A later block gets the last turns before it and the system turn that opens the
    conversation, so that a very long conversation is formatted by many tasks.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(0)).alias("block"), F.lit(NEW).alias("kind"))
    ends = turns.groupBy(F.col("conv_id").alias("c")).agg(
        F.min("turn").alias("opening"), F.min("block").alias("first"), F.max("block").alias("last")).where("last > first")
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    later = turns.join(ends, same).where("block > first").select("c", F.col("block").alias("later")).distinct()
    systems = turns.join(ends, same).where("turn = opening AND role = 'system'").drop("c").join(later, same).select(
        "conv_id", "turn", "role", "text", F.col("later").alias("block"), F.lit(SYSTEM).alias("kind"))
    tails = turns.where((F.pmod("turn", F.lit(BLOCK)) >= BLOCK - history_turns) & (F.col("role") != "system")).select(
        "conv_id", "turn", "role", "text", F.col("block") + 1, F.lit(HISTORY))
    return turns.union(systems).union(tails)


def format_conversations(conversations: DataFrame, ranks_file: str, budget: int = 4096, history: int = 1024,
                         history_turns: int = 8) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as samples of at most `budget` tokens.

    Returns conv_id, block and sample (which order a conversation's samples), text, the
    character ranges of `text` that count for the loss, how many leading turns repeat
    earlier ones, and tokens. The system turn that opens a conversation leads all its
    samples, followed by up to `history` tokens of the turns before. Every turn is new in
    just one sample. One that does not fit beside the system turn stays whole, in a
    sample above the budget. Turns go by number, those without one first, and equal
    numbers by role and text; repeated rows are turns of their own. NULL roles and
    texts are empty; an empty table gives no samples.
    """
    with open(ranks_file, "rb") as file:
        ranks = conversations.sparkSession.sparkContext.broadcast(file.read())

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks.value)
        turns = read_rows(batches, ["conv_id", "block", "kind", "role", "text"])
        return write_rows((
            (*key, i, *sample) for key, of_block in groupby(turns, itemgetter(0, 1))
            for i, sample in enumerate(windows((turn[2:] for turn in of_block), count, budget, history))), SAMPLE)

    # A system turn that opens a conversation comes first among turns of the same number.
    opening = F.when(F.col("role") == "system", 0).otherwise(1)
    return blocks_with_context(conversations, history_turns).repartition("conv_id", "block").sortWithinPartitions(
        "conv_id", "block", "kind", F.asc_nulls_first("turn"), opening, "role", "text").mapInArrow(samples, from_arrow_schema(SAMPLE))


def digest_samples(samples: DataFrame) -> DataFrame:
    """What reading `samples` back gives for each conversation, as lengths and SHA-256 digests.

    A digest runs over a conversation from start to end, so one task reads all of its
    samples in turn and holds one at a time.
    """

    def digest(samples: Iterable[tuple]) -> tuple:
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, loss, repeated in samples:
            formatted_chars += len(text)
            for role, said in list(read_turns(text))[repeated:]:
                turns.update(f"{role}\n{said}\n".encode())
                n_turns += 1
            for span in loss:
                part = unescape(text[span["start"]:span["end"]])
                learned.update(part.encode())
                loss_chars += len(part)
        return n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = read_rows(batches, ["conv_id", "text", "loss", "repeated"])
        return write_rows(((conv, *digest(of_conv)) for conv, of_conv in groupby(rows, itemgetter(0))), DIGEST)

    return samples.repartition("conv_id").sortWithinPartitions("conv_id", "block", "sample").mapInArrow(
        digests, from_arrow_schema(DIGEST))


def format_all(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations for a context of 4,096 tokens and digest what the samples hold."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digest_samples(format_conversations(conversations, os.path.join(folder, "byte_bpe_multi_50k.tiktoken")))
