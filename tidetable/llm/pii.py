"""Pseudonymize PII and secrets by replacing them with realistic surrogates.

Surrogates are derived deterministically from a secret key and the original value, so they are
consistent across documents, tasks and reruns without a shuffle or a stored mapping table.

Null text becomes an empty string, text is never truncated, duplicate rows produce identical
results, extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidetable.llm.batches import (
    to_python_strings,
    map_text_batches,
    lengths_to_offsets,
)
from tidetable.llm.corpus import document_id
from tidetable.llm.pii_entities import PREFILTER_PATTERN, Entity, find_entities
from tidetable.llm.surrogates import SurrogateGenerator
from tidetable.session import repartition_if_small

_RESULT_SCHEMA = (
    "doc_id long, text string, n_entities int, "
    "entities array<struct<start: int, end: int, kind: string>>"
)

# Must exceed the length of the longest name list so that collision resolution tries every name.
_MAX_STEPS = 64


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII and secrets with surrogates, returning one row per input row regardless of ID.

    Covers names, dates of birth, street and email addresses, phone, card, account and social
    security numbers, IP addresses, passwords, access tokens and private keys. All other text is
    unchanged. The result has ``doc_id``, the new ``text``, ``n_entities`` and ``entities``, which
    holds each surrogate's ``kind`` and its ``start`` and ``end`` in code points of the new text.

    Anyone with the ``key`` can reverse the replacements, so keep it secret.
    """
    if not key:
        raise ValueError("The key must not be empty.")

    def pseudonymize_batch(batch: pa.RecordBatch) -> list:
        texts = to_python_strings(batch["text"])
        entities = [[]] * len(batch)
        for row, line_spans in _find_candidate_lines(batch["text"]).items():
            detected = find_entities(texts[row], line_spans)
            texts[row], entities[row] = replace_entities(
                texts[row], detected, key.encode()
            )
        return [batch["doc_id"], texts, list(map(len, entities)), entities]

    return map_text_batches(
        repartition_if_small(docs.select(document_id(), "text")),
        pseudonymize_batch,
        _RESULT_SCHEMA,
    )


def replace_entities(
    text: str, entities: Sequence[Entity], key: bytes
) -> tuple[str, list[Entity]]:
    """Replace entities with surrogates and return the new text and the updated entity spans."""
    values = [(kind, text[start:end]) for start, end, kind in entities]
    surrogates = _assign_unique_surrogates(values, key)
    parts, new_entities, cursor, shift = [], [], 0, 0
    for (start, end, kind), value in zip(entities, values):
        surrogate = surrogates[value]
        parts += [text[cursor:start], surrogate]
        new_entities.append(Entity(start + shift, start + shift + len(surrogate), kind))
        cursor = end
        shift = shift + len(surrogate) - (end - start)
    return "".join([*parts, text[cursor:]]), new_entities


def _assign_unique_surrogates(
    values: list[tuple[str, str]], key: bytes
) -> dict[tuple[str, str], str]:
    """Map each ``(kind, value)`` in one text to a surrogate, keeping distinct values distinct.

    A surrogate that collides with an original value in the same text would leak real data, so the
    next unused candidate is chosen. An original is reused only if the format has no candidates left.
    """
    originals = {_normalize_entity(*value): value for value in values}
    used, generators = set(), {}
    for normalized, (kind, value) in originals.items():
        candidates = []
        for step in range(1, _MAX_STEPS + 1):
            candidate = _normalize_entity(
                kind, SurrogateGenerator(key, step).of(kind, value)
            )
            candidates.append(
                (
                    candidate in used,
                    candidate == normalized,
                    candidate in originals,
                    step,
                    candidate,
                )
            )
            if candidate not in used and candidate not in originals:
                break
        *_, step, candidate = min(candidates)
        generators[normalized] = SurrogateGenerator(key, step)
        used.add(candidate)
    return {
        value: generators[_normalize_entity(*value)].of(*value) for value in set(values)
    }


def _normalize_entity(kind: str, value: str) -> tuple[str, str]:
    """Return a canonical ``(kind, value)`` so that formatting variants compare equal."""
    return kind, (
        re.sub(r"\W", "", value) if kind in ("phone", "card", "iban") else value.lower()
    )


def _find_candidate_lines(texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
    """Return the spans of lines that match the prefilter, keyed by row index."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    row_offsets = line_lists.offsets.to_numpy()
    line_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    candidates = np.flatnonzero(pc.match_substring_regex(lines, PREFILTER_PATTERN))
    spans_by_row = defaultdict(list)
    for line, row in zip(
        candidates, np.searchsorted(row_offsets, candidates, "right") - 1
    ):
        start, next_start = (
            line_offsets[line : line + 2] - line_offsets[row_offsets[row]]
        ).tolist()
        spans_by_row[row].append((start, next_start - 1))
    return spans_by_row
