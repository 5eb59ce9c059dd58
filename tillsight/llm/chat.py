"""Format conversations as training text and validate the output with a render/parse round trip.

Each conversation is rendered as size-bounded parts that concatenate to its full text. Most have a single
part; very long conversations are split across tasks and never fully loaded into memory.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import split_batches
from tillsight.llm.chat_grammar import (
    ASSISTANT,
    MalformedChatError,
    Turn,
    parse,
    render,
    unescape,
)
from tillsight.llm.cluster import map_batches
from tillsight.llm.corpus import sanitized_text

_PARTS_SCHEMA = "conv_id long, section long, part int, formatted string, loss_spans array<struct<start: long, end: long>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 128


def format_conversations(
    turns: DataFrame, section_turns: int = 1024, part_chars: int = 1 << 18
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ``conv_id, section, part, formatted, loss_spans``.

    Concatenating ``formatted`` in ``section``, ``part`` order gives a conversation's full text. A section covers
    ``section_turns`` turn numbers; a part ends with the turn that brings its size to at least ``part_chars``.
    ``loss_spans`` holds the ``start, end`` code point offsets of each assistant text within the part.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, and ties are broken by role
    and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    section = F.coalesce(
        F.call_function("div", F.col("turn"), F.lit(section_turns)), F.lit(2**63 - 1)
    )
    role = F.coalesce(F.make_valid_utf8("role"), F.lit(""))
    sorted_turns = (
        turns.select(
            "conv_id",
            section.alias("section"),
            role.alias("role"),
            sanitized_text(),
            "turn",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    return map_batches(
        sorted_turns.drop("turn"), _format_sections, _PARTS_SCHEMA, part_chars
    )


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Return one row of counts and digests per conversation, using only its formatted text and loss spans.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text within the loss spans. Hashing is sequential, so each
    conversation's parts are streamed through a single task in constant memory.
    """
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(
        sorted_parts.select("conv_id", "formatted", "loss_spans"),
        _digest_conversations,
        _DIGESTS_SCHEMA,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch], text_column: str) -> Iterator[tuple]:
    for batch in split_batches(batches, text_column):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[list]:
    return (list(map(list, zip(*batch))) for batch in batched(rows, _ROWS_PER_BATCH))


def _format_sections(
    batches: Iterator[pa.RecordBatch], part_chars: int
) -> Iterator[list]:
    return _to_column_batches(
        (*section_key, part_index, *_format_part(turns))
        for section_key, rows in groupby(_iter_rows(batches, "text"), itemgetter(0, 1))
        for part_index, turns in enumerate(
            _split_into_parts((Turn(*row[2:]) for row in rows), part_chars)
        )
    )


def _split_into_parts(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    part, size = [], 0
    for turn in turns:
        if size >= part_chars:
            yield part
            part, size = [], 0
        part.append(turn)
        size += len(turn.role) + len(turn.text) + 1
    yield part


def _format_part(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    contents, spans, length = [], [], 0
    for turn in turns:
        content, text_start, text_end = render(turn)
        if turn.role == ASSISTANT:
            spans.append((length + text_start, length + text_end))
        contents.append(content)
        length += len(content)
    formatted = "".join(contents)
    if parse(formatted) != turns:
        raise MalformedChatError(
            "Turns that read back one by one did not do so together"
        )
    return formatted, spans


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    conversations = groupby(_iter_rows(batches, "formatted"), itemgetter(0))
    return _to_column_batches(
        (conv_id, *_compute_digests(parts)) for conv_id, parts in conversations
    )


def _compute_digests(parts: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turn_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for _, formatted, spans in parts:
        turns = parse(formatted)
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in spans
        )
        turn_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        turn_count += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        turn_count,
        turn_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
