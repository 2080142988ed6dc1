"""Parse plain-text chat transcripts into turns and render them in one canonical format.

Speaker markers vary in style, may be missing, and may be quoted inside a turn. A hidden Markov
model therefore predicts each line's role and whether it starts a turn, based on the line's marker,
its shape and the surrounding lines.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    format_string,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.rows import bind_once, with_struct_fields
from tallyhouse.llm.words import apply_text_udf

ROLES = ("system", "user", "assistant")

# The control tokens of the ChatML format.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPEAKER_PATTERN = r"([^\W\d_][\w.-]{0,19}(?: [\w.-]{1,19})?)"
_TIMESTAMP_PATTERN = r"(?:[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? )?"
# Speaker marker styles, each optionally preceded by a timestamp.
_MARKER_STYLES = (
    r"\[{}\]:?",
    "<{}>",
    r"#{{1,4}} ?{}:",
    r"\*\*{}(?::\*\*|\*\*:)",
    "{}:",
    "{}>",
)
_MARKER_RE = re.compile(
    rf"{_TIMESTAMP_PATTERN}(?:{'|'.join(style.format(_SPEAKER_PATTERN) for style in _MARKER_STYLES)})(?: |\r?$)"
)

_END_PUNCTUATION = ".?!:"
# Cardinality of each line feature: hashed speaker name, marker style, length bucket, final
# punctuation, and whether the previous line is blank.
_FEATURE_CARDINALITIES = (
    1 << 12,
    len(_MARKER_STYLES) + 1,
    12,
    len(_END_PUNCTUATION) + 1,
    2,
)
_FEATURE_OFFSETS = np.cumsum((0, *_FEATURE_CARDINALITIES[:-1]))
# Total pseudocount spread over each distribution, so that unseen events have nonzero probability.
SMOOTHING = 1.0


@dataclass(frozen=True)
class SpeakerModel:
    """HMM log probabilities. State 2r starts a turn of role r, and state 2r + 1 continues it."""

    roles: Sequence[str]
    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return each turn's role and text, stripping the speaker marker from its first line only."""
        lines = transcript.split("\n") if transcript.strip() else []
        log_likelihoods = self.emissions[
            np.array(encode_line_features(lines), int).reshape(
                -1, len(_FEATURE_CARDINALITIES)
            )
        ]
        states = viterbi(self.initial, self.transitions, log_likelihoods.sum(axis=1))
        turns = []
        for line, state in zip(lines, states, strict=True):
            if state % 2 == 0:
                marker = _MARKER_RE.match(line)
                turns.append(
                    (self.roles[state // 2], [line[marker.end() if marker else 0 :]])
                )
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(turn_lines).strip()) for role, turn_lines in turns]


def fit_speaker_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES, text: str = "transcript"
) -> SpeakerModel:
    """Fit the HMM by counting transitions and line features in labelled transcripts.

    ``openings`` lists each turn's ``role`` and zero-based first ``line``. Spark aggregates the
    counts into a fixed-size table. Lines before the first turn and turns with an unknown or null
    role are ignored. If two turns start on the same line, only one is used. Rows are not
    deduplicated. A model fit on empty input parses each transcript as one turn of the first role.
    """
    num_states = 2 * len(roles)
    symbols = apply_text_udf(
        lambda t: encode_line_features(t.split("\n")), "array<array<int>>", text
    )
    lines = labelled_df.select(symbols.alias("symbols"), "openings").select(
        inline(_label_lines(col("symbols"), col("openings"), roles))
    )
    # Count the previous state as an extra symbol, with a sentinel value for the first line.
    events = explode(
        array_append("symbols", sum(_FEATURE_CARDINALITIES) + col("before"))
    ).alias("symbol")
    count_table = (
        lines.select("state", events)
        .groupBy("state", "symbol")
        .count()
        .toArrow()
        .drop_null()
    )

    counts = np.zeros((sum(_FEATURE_CARDINALITIES) + num_states + 1, num_states))
    counts[count_table["symbol"], count_table["state"]] = count_table["count"]
    *feature_counts, transitions = np.split(counts, np.cumsum(_FEATURE_CARDINALITIES))

    # Any role may start a turn, but only the current one can continue, which is the likeliest case.
    prior = np.zeros_like(transitions)
    prior[:, ::2] = 1 / num_states
    prior[np.arange(num_states), np.arange(num_states) | 1] = 1
    transitions = (transitions + SMOOTHING * prior) * (prior > 0)
    with np.errstate(divide="ignore"):
        transitions = np.log(transitions / transitions.sum(axis=1, keepdims=True))
    smoothed = (feature + SMOOTHING / len(feature) for feature in feature_counts)
    emissions = np.concatenate(
        [np.log(feature / feature.sum(axis=0)) for feature in smoothed]
    )
    return SpeakerModel(tuple(roles), transitions[-1], transitions[:-1], emissions)


def parse_transcripts(
    transcripts: DataFrame, model: SpeakerModel, text: str = "transcript"
) -> DataFrame:
    """Add the most likely ``turns`` (``role`` and ``text``) and their ChatML rendering, ``chat``.

    Every line belongs to exactly one turn, and whitespace around a turn is stripped. Runtime is
    linear in the number of lines, with no shuffle. A null, empty or blank transcript has no turns
    and an empty chat. Ties between equally likely parses go to the role the model lists first.
    """
    turns = apply_text_udf(model.turns, "array<struct<role string, text string>>", text)
    parsed = bind_once(
        turns,
        lambda bound: struct(bound.alias("turns"), render_chat(bound).alias("chat")),
    )
    return with_struct_fields(transcripts, parsed)


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping control tokens in the text so they cannot start a turn."""

    def render_turn(turn: Column) -> Column:
        escaped_text = regexp_replace(
            turn["text"], r"<\|(im_start|im_end)\|>", "<| $1 |>"
        )
        return format_string(
            f"{TURN_START}%s\n%s{TURN_END}\n", turn["role"], escaped_text
        )

    return concat_ws("", transform(turns, render_turn))


def encode_line_features(lines: Sequence[str]) -> list[np.ndarray]:
    """Encode each line as one observation symbol per feature, offset to be unique across features."""
    symbols, prev_content = [], ""
    for line in lines:
        speaker = style = 0
        if marker := _MARKER_RE.match(line):
            style = marker.lastindex
            speaker = 1 + xxh3_64_intdigest(marker[style].casefold().encode()) % (
                _FEATURE_CARDINALITIES[0] - 1
            )
        content = line.strip()
        length_bucket = min(len(content).bit_length(), _FEATURE_CARDINALITIES[2] - 1)
        ending = _END_PUNCTUATION.find(content[-1:] or " ") + 1
        symbols.append(
            _FEATURE_OFFSETS + (speaker, style, length_bucket, ending, not prev_content)
        )
        prev_content = content
    return symbols


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, log_likelihoods: np.ndarray
) -> list[int]:
    """Return the most likely state sequence, given each observation's log likelihood per state."""
    if not len(log_likelihoods):
        return []
    best_scores = initial + log_likelihoods[0]
    backpointers = np.zeros(log_likelihoods.shape, np.int16)
    for step in range(1, len(log_likelihoods)):
        path_scores = best_scores[:, None] + transitions
        backpointers[step] = path_scores.argmax(axis=0)
        best_scores = path_scores.max(axis=0) + log_likelihoods[step]
    states = [int(best_scores.argmax())]
    for prev_states in backpointers[:0:-1]:
        states.append(int(prev_states[states[-1]]))
    return states[::-1]


def _label_lines(symbols: Column, openings: Column, roles: Sequence[str]) -> Column:
    """Return each line's ``symbols``, ``state`` and previous state (``before``), null if unknown."""
    num_lines = size(symbols)

    def encode_opening(opening: Column) -> Column:
        role_position = array_position(lit(list(roles)), opening["role"]).cast("int")
        state = when(role_position > 0, 2 * role_position - 2)
        return struct(opening["line"].cast("int").alias("line"), state.alias("state"))

    def get_line_states(turns: Column) -> Column:
        def expand_turn(turn: Column, i: Column) -> Column:
            turn_length = coalesce(get(turns, i + 1)["line"], num_lines) - turn["line"]
            start_states = array_repeat(turn["state"], turn_length)
            return transform(
                start_states, lambda state, offset: state + (offset > 0).cast("int")
            )

        return flatten(transform(turns, expand_turn))

    def with_states(states: Column) -> Column:
        prev_states = array_prepend(states, 2 * len(roles))
        return transform(
            symbols,
            lambda line_symbols, i: struct(
                line_symbols.alias("symbols"),
                states[i].alias("state"),
                prev_states[i].alias("before"),
            ),
        )

    valid_openings = F.filter(
        openings, lambda opening: opening["line"].between(0, num_lines - 1)
    )
    unlabelled_turn = struct(lit(0).alias("line"), lit(None).cast("int").alias("state"))
    turns = sort_array(
        array_append(transform(valid_openings, encode_opening), unlabelled_turn)
    )
    return bind_once(bind_once(turns, get_line_states), with_states)
