"""Count tokens by field or section, tokenizing each whole document once.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not add
up to what a model is trained on. Instead, each token's character span is matched to the sections
it overlaps.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    coalesce,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.rows import bind_once, with_struct_fields
from tallyhouse.llm.tokenizer import Spans, Vocabulary

BoundaryPolicy = Literal["first", "last", "most"]

_SECTION_COUNTS_TYPE = pa.list_(
    pa.struct(
        {
            "section": pa.string(),
            "chars": pa.int64(),
            "tokens": pa.int64(),
            "crossing_tokens": pa.int64(),
        }
    )
)


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: Column,
    sections: Column,
    boundary_policy: BoundaryPolicy = "most",
) -> DataFrame:
    """Add ``section_tokens`` and ``n_tokens``, the sum of the per-section ``tokens``.

    ``sections`` is an array of ``name``, ``start`` and exclusive ``end`` in code points. The result
    has the ``section``, ``chars``, ``tokens`` and ``crossing_tokens`` of each, in the same order.
    Text outside all sections is appended as a section with a null name. ``boundary_policy`` assigns
    a token that crosses a boundary to the section containing its ``first`` character, its ``last``
    character, or ``most`` of its characters, with ties going to the earlier section. Tokens are
    counted within each task, without a shuffle.

    Null text is treated as empty. Null sections are ignored, and a section with null or reversed
    bounds is empty. Sections are clipped to the text; where they overlap, the one listed first
    takes precedence.
    """
    if boundary_policy not in get_args(BoundaryPolicy):
        raise ValueError(
            f"the rule for crossing tokens must be one of {get_args(BoundaryPolicy)}"
        )

    def count_batch_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encode = vocabulary.span_encoder()
        for texts, section_lists in batches:
            contents = (content.as_py().decode(errors="replace") for content in texts)
            counts = [
                count_section_tokens(
                    encode(content), len(content), doc_sections or [], boundary_policy
                )
                for content, doc_sections in zip(
                    contents, section_lists.to_pylist(), strict=True
                )
            ]
            yield pa.array(counts, _SECTION_COUNTS_TYPE)

    def with_total(counts: Column) -> Column:
        total = aggregate(
            counts, lit(0).cast("bigint"), lambda acc, section: acc + section["tokens"]
        )
        return struct(total.alias("n_tokens"), counts.alias("section_tokens"))

    content = coalesce(text.cast("string"), lit("")).cast("binary")
    section_counts = arrow_udf(
        count_batch_tokens, from_arrow_type(_SECTION_COUNTS_TYPE)
    )(content, array_compact(sections))
    return with_struct_fields(documents, bind_once(section_counts, with_total))


def count_section_tokens(
    token_spans: Spans,
    text_length: int,
    sections: Sequence[dict],
    boundary_policy: BoundaryPolicy,
) -> list:
    """Assign one text's sorted token spans to its sections and return the counts per section."""
    boundaries, section_ids = _find_section_boundaries(sections, text_length)
    starts, ends = token_spans
    first_segment = np.searchsorted(boundaries[1:-1], starts, side="right")
    last_segment = np.maximum(
        np.searchsorted(boundaries[1:-1], ends, side="left"), first_segment
    )

    token_sections = section_ids[
        last_segment if boundary_policy == "last" else first_segment
    ]
    crossing_tokens = np.flatnonzero(first_segment != last_segment)
    for token in crossing_tokens if boundary_policy == "most" else ():
        candidates = section_ids[first_segment[token] : last_segment[token] + 1]
        overlaps = np.diff(
            boundaries[first_segment[token] : last_segment[token] + 2].clip(
                starts[token], ends[token]
            )
        )
        token_sections[token] = candidates[
            ((candidates[:, None] == candidates) @ overlaps).argmax()
        ]

    names = [*(section["name"] for section in sections), None]
    char_counts = np.bincount(section_ids, np.diff(boundaries), len(names)).astype(int)
    token_counts = (
        np.bincount(ids, minlength=len(names))
        for ids in (token_sections, token_sections[crossing_tokens])
    )
    rows = list(zip(names, char_counts, *token_counts, strict=True))
    return rows if char_counts[-1] else rows[:-1]


def _find_section_boundaries(
    sections: Sequence[dict], text_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the section boundary offsets and the section index of each segment between them."""
    spans = [(section["start"], section["end"]) for section in sections]
    spans = np.array([(0, 0) if None in span else span for span in spans], int).clip(
        0, text_length
    )
    boundaries = np.union1d(spans, [0, text_length])
    section_ids = np.full(len(boundaries) - 1, len(sections))
    for section_id, (start, end) in reversed(
        list(enumerate(np.searchsorted(boundaries, spans)))
    ):
        section_ids[start:end] = section_id
    changes = np.flatnonzero(np.diff(section_ids, prepend=-1))
    return np.append(boundaries[changes], text_length), section_ids[changes]


def concat_fields_with_sections(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate the fields with ``separator``, returning the text and one section per field.

    Null fields are treated as empty. The separators belong to no section.
    """
    values = [coalesce(value.cast("string"), lit("")) for value in fields.values()]
    sections, start = [], lit(0)
    for name, value in zip(fields, values, strict=True):
        sections.append(_section(name, start, start + length(value)))
        start = start + length(value) + len(separator)
    return concat_ws(separator, *values), array(*sections)


def page_sections(text: Column) -> Column:
    """Return sections for the first line (``header``), the ``body`` and the last line (``footer``).

    Titles, menus and licence notices tend to appear in the first and last lines. A line includes
    its line break, and a single-line text is all header.
    """
    text = coalesce(text, lit(""))
    end = length(text)
    header_end = least(length(substring_index(text, "\n", 1)) + 1, end)
    footer_start = greatest(end - length(substring_index(text, "\n", -1)), header_end)
    return array(
        _section("header", lit(0), header_end),
        _section("body", header_end, footer_start),
        _section("footer", footer_start, end),
    )


def _section(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
