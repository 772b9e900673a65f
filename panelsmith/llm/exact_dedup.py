"""Exact duplicates by Grace hash partitioning, comparing complete texts.

Texts are equal when they are identical after deleting all ASCII white space.
The work has two levels.  Each input partition first finds its own groups of
equal texts, so a text that makes up a third of the corpus leaves a partition
once.  Only these representatives are shuffled by content; the second level
groups them the same way.  Documents learn the outcome through the number of
their partition's group, which no popular text can skew.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.storage import stored

WHITE_SPACE = b" \t\n\v\f\r"
TABLE_BYTES = 64 << 20
SPILL_FILES = 16


class ContentTable:
    """An open-addressing hash table of distinct texts, told apart by their complete content."""

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.entries: list[tuple[bytes, bytes, list]] = []
        self.bytes = 0

    def find(self, digest: bytes, content: bytes) -> int:
        """The slot that holds ``content``, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[8:16], "little") & mask
        while (entry := self.slots[at]) >= 0:
            if self.entries[entry][0] == digest and self.entries[entry][1] == content:
                break
            at = (at + 1) & mask
        return at

    def insert(self, at: int, digest: bytes, content: bytes, members: list) -> None:
        self.slots[at] = len(self.entries)
        self.entries.append((digest, content, members))
        self.bytes += len(content) + 200
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for k, (own, text, _) in enumerate(self.entries):
                self.slots[self.find(own, text)] = k


def grace_groups(
    records: Iterable[tuple[bytes, bytes, tuple]], table_bytes: int = TABLE_BYTES, level: int = 0
) -> Iterator[tuple[bytes, bytes, list]]:
    """Group ``(digest, content, member)`` records by content in bounded memory.

    Once the table holds ``table_bytes`` of distinct texts, records with other
    texts go to spill files by four bits of their digest; each file is then
    grouped alike with the next four bits.  Copies of a text in the table need
    no room for their text.  Spill files belong to the running task and vanish with it.
    """
    table, spills = ContentTable(), []
    for digest, content, member in records:
        at = table.find(digest, content)
        if table.slots[at] >= 0:
            table.entries[table.slots[at]][2].append(member)
        elif table.bytes < table_bytes or level >= 32:
            table.insert(at, digest, content, [member])
        else:
            spills = spills or [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
            bits = digest[16 + level // 2] >> (4 * (level % 2)) & 15
            pickle.dump((digest, content, member), spills[bits], pickle.HIGHEST_PROTOCOL)
    yield from table.entries
    del table
    for spill in spills:
        with spill:
            spill.seek(0)
            yield from grace_groups(_spilled(spill), table_bytes, level + 1)


def _spilled(file) -> Iterator[tuple[bytes, bytes, tuple]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _best(members: list[tuple]) -> tuple:
    """Of ``(length, id, ...)`` members the longest, then the smallest id."""
    return min(members, key=lambda m: (-m[0], m[1]))


_MEMBERS = pa.schema([("doc_id", pa.int64()), ("part_group", pa.int64()), ("text_sha256", pa.string()), ("length", pa.int64()), ("best_id", pa.int64()), ("copies", pa.int64()), ("content", pa.binary())])
_MEMBERS_DDL = "doc_id long, part_group long, text_sha256 string, length long, best_id long, copies long, content binary"


def _rows(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of a bounded size from tuples; the last column may be long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
        if size >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _partition_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document; the first of each group also carries the text and what is known of the group."""

    def records():
        for batch in batches:
            for doc_id, length, text in zip(*(c.to_pylist() for c in batch.columns)):
                content = (text or b"").translate(None, WHITE_SPACE)
                yield hashlib.sha256(content).digest(), content, (length or 0, doc_id)

    def rows():
        base = TaskContext.get().partitionId() << 40
        for k, (digest, content, members) in enumerate(grace_groups(records())):
            length, best = _best(members)
            for n, (_, doc_id) in enumerate(members):
                yield (doc_id, base + k, digest.hex(), *((length, best, len(members), content) if n == 0 else (None,) * 4))

    yield from _rows(rows(), _MEMBERS)


_KEEPERS = pa.schema([("part_group", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _corpus_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each partition's group, the document to keep in the whole corpus."""

    def records():
        for batch in batches:
            for digest, length, best, copies, group, content in zip(*(c.to_pylist() for c in batch.columns)):
                yield bytes.fromhex(digest), content, (length, best, copies, group)

    def rows():
        for _, _, members in grace_groups(records()):
            keep, size = _best(members)[1], sum(m[2] for m in members)
            yield from ((m[3], keep, size) for m in members)

    yield from _rows(rows(), _KEEPERS)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Say for every document which one of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, the last being
    the digest of the text without white space.  The text with the most code
    points stays, then the smallest id.  Null counts as an empty text, and empty
    texts are equal to each other.  Rows that repeat an id are each a member, so
    they all appear and count.  Ids are integers and never null.
    """
    members = stored(
        docs.select(F.col(id_column).cast("long"), F.length(text_column).cast("long"), F.col(text_column).cast("binary"))
        .mapInArrow(_partition_groups, _MEMBERS_DDL),
        "equal-texts",
    )
    keepers = (
        members.where("content is not null")
        .select("text_sha256", "length", "best_id", "copies", "part_group", "content")
        .repartition("text_sha256")
        .mapInArrow(_corpus_groups, "part_group long, keep_id long, group_size long")
    )
    return members.select("doc_id", "part_group", "text_sha256").join(keepers, "part_group").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
