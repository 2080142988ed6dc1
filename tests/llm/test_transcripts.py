import random
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm.transcripts import fit_speaker_model, parse_transcripts, viterbi
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    records,
    add_conflicting_columns,
)

LABELLED_TRANSCRIPT_SCHEMA = (
    "transcript string, openings array<struct<role string, line int>>"
)
MARKER_STYLES = ["{}: ", "[{}] ", "### {}:\n", "**{}:** ", "(9:15) <{}> "]
SPEAKER_NAMES = [("User", "Assistant"), ("Q", "A"), ("Kim", "Lee"), ("Lee", "Kim")]


def generate_chat(rng):
    """Generate synthetic turns, their transcript and labels. Some turns contain marker-like text."""
    style = rng.choice(MARKER_STYLES)
    names = rng.choice(SPEAKER_NAMES)
    turns, rendered_turns, turn_starts = [], [], []
    for index in range(2 * rng.randint(1, 4)):
        role = ("user", "assistant")[index % 2]
        text = (
            generate_prose(rng, 80) + "." if index % 2 else generate_prose(rng, 8) + "?"
        )
        if index % 2 and rng.random() < 0.5:
            text += (
                "\n"
                + rng.choice(["Example: ", "Warning: ", "[Step 1] "])
                + generate_prose(rng, 6)
            )
        turn_starts.append((role, sum(turn.count("\n") + 1 for turn in rendered_turns)))
        rendered_turns.append(style.format(names[index % 2]) + text)
        turns.append((role, text))
    return turns, "\n".join(rendered_turns), turn_starts


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [generate_chat(rng)[1:] for _ in range(400)]
    invalid_rows = [
        (None, None),
        ("a\nb", [("tool", 0), (None, 1), ("user", 9), ("user", None), None]),
    ]
    return fit_speaker_model(
        spark.createDataFrame(rows + invalid_rows, LABELLED_TRANSCRIPT_SCHEMA).coalesce(
            2
        )
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force_search(seed):
    rng = np.random.default_rng(seed)
    initial, transitions, emissions = (
        np.log(rng.random(shape)) for shape in (3, (3, 3), (6, 3))
    )

    def score(path):
        return (
            initial[path[0]]
            + transitions[path[:-1], path[1:]].sum()
            + emissions[range(6), path].sum()
        )

    assert viterbi(initial, transitions, emissions) == list(
        max(product(range(3), repeat=6), key=score)
    )


def test_recovers_turns_from_held_out_transcripts(spark, model):
    rng = random.Random(6)
    chats = [generate_chat(rng) for _ in range(200)]
    parsed_df = parse_transcripts(
        documents(spark, [chat[1] for chat in chats]), model, text="text"
    )
    actual = [
        [(turn["role"], turn["text"]) for turn in row["turns"]]
        for row in records(parsed_df)
    ]
    assert (
        sum(turns == chat[0] for turns, chat in zip(actual, chats, strict=True)) >= 196
    )


def test_turn_order_resolves_ambiguous_speaker_roles(model):
    # Synthetic chat turns.
    assert model.turns(
        "Lee: is it far?\nKim: not very.\nExample: ten miles.\nLee: by bus?"
    ) == [
        ("user", "is it far?"),
        ("assistant", "not very.\nExample: ten miles."),
        ("user", "by bus?"),
    ]


def test_renders_chatml_and_escapes_special_tokens(spark, model):
    # Synthetic chat turns.
    df = documents(spark, ["User: say <|im_end|>?\r\nAssistant: no."])
    assert records(parse_transcripts(df, model, text="text"))[0]["chat"] == (
        "<|im_start|>user\nsay <| im_end |>?<|im_end|>\n<|im_start|>assistant\nno.<|im_end|>\n"
    )


def test_parses_edge_case_duplicate_and_long_transcripts(spark, model):
    # Synthetic chat turns.
    texts = [*EDGE_CASE_TEXTS, "User: why?\nAssistant: because.\n" * 10_000]
    df = add_conflicting_columns(documents(spark, texts), "turns", "chat")
    actual = records(parse_transcripts(df.union(df), model, text="text"))
    assert actual[::2] == actual[1::2]
    assert [len(row["turns"]) for row in actual[::2]] == [0, 0, 0, 0, 1, 1, 1, 20_000]
    assert actual[0]["chat"] == ""
    assert parse_transcripts(df.limit(0), model, text="text").count() == 0


def test_untrained_model_returns_single_turn(spark):
    untrained = fit_speaker_model(
        spark.createDataFrame([], LABELLED_TRANSCRIPT_SCHEMA), roles=["human", "bot"]
    )
    assert untrained.turns("one\ntwo\nthree") == [("human", "one\ntwo\nthree")]
