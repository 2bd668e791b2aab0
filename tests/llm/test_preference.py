"""Tests for building preference pairs. All chat turns are synthetic."""

from itertools import compress

import pytest

from barwright.llm.preference import build_preference_pairs
from tests.llm.support import create_df
from tests.support import collect_sorted_rows

OPENING_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi <|im_end|>"),
    ("assistant", "Hello."),
    ("user", "2+2?"),
]
RIGHT = ("assistant", "4")
WRONG = ("assistant", "Fünf")
THANKS = ("user", "Thanks")


def create_conversations_df(spark, turns):
    return create_df(spark, turns, "conv_id long, turn long, role string, text string")


def number_turns(*conversations):
    return [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]


def render_chat(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def decode_tokens(tokenizer, token_ids) -> str:
    special_tokens = {
        tokenizer.start_of_turn: b"<|im_start|>",
        tokenizer.end_of_turn: b"<|im_end|>",
    }
    return b"".join(
        special_tokens.get(token_id)
        or tokenizer.encoding.decode_single_token_bytes(token_id)
        for token_id in token_ids
    ).decode()


def test_prompt_is_common_prefix_and_loss_mask_selects_assistant_tokens(
    spark, tokenizer
):
    cases = [
        (OPENING_TURNS, [RIGHT, THANKS, ("assistant", "Bye")], [WRONG, THANKS], True),
        (OPENING_TURNS, [], [], False),
        (OPENING_TURNS, [RIGHT], [], False),
        ([], [("user", "Hi"), RIGHT], [("system", "Hi"), RIGHT], True),
        ([], [], OPENING_TURNS, False),
    ]
    chosen, rejected = (
        number_turns(*(case[0] + case[side] for case in cases)) for side in (1, 2)
    )
    pairs_df = build_preference_pairs(
        create_conversations_df(spark, chosen + chosen[:3]),
        create_conversations_df(spark, rejected),
        tokenizer,
    )
    pairs = sorted(pairs_df.collect())
    assert len(pairs) == len(cases)
    for pair, (prompt, *completions, usable) in zip(pairs, cases):
        assert (pair.n_prompt_turns, pair.usable) == (len(prompt), usable)
        assert (
            pair.prompt
            == decode_tokens(tokenizer, pair.prompt_ids)
            == render_chat(prompt)
        )
        assert pair.prompt_ids.count(tokenizer.end_of_turn) == len(prompt)
        for side, turns in zip(("chosen", "rejected"), completions):
            token_ids = pair[f"{side}_ids"]
            loss_mask = pair[f"{side}_mask"]
            assert pair[side] == decode_tokens(tokenizer, token_ids) == render_chat(
                turns
            ) and len(token_ids) == len(loss_mask)
            assistant_text = "".join(
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            )
            assert (
                decode_tokens(tokenizer, compress(token_ids, loss_mask))
                == assistant_text
            )


def test_handles_nulls_in_each_column(spark, tokenizer):
    shared_turns = [
        (1, -1, None, "Who?"),
        (1, 0, "user", None),
        (None, 0, "user", "Lost"),
    ]
    chosen_df, rejected_df = (
        create_conversations_df(spark, [*shared_turns, (1, None, *answer)])
        for answer in (RIGHT, WRONG)
    )
    assert collect_sorted_rows(
        build_preference_pairs(chosen_df, rejected_df, tokenizer),
        "conv_id",
        "prompt",
        "chosen",
        "rejected",
    ) == [
        (
            1,
            render_chat([("unknown", "Who?"), ("user", "")]),
            render_chat([RIGHT]),
            render_chat([WRONG]),
        )
    ]


def test_concatenated_parts_match_unsplit_pair(spark, tokenizer):
    turns = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(-20, 100)]
    turns += [(1, 50, "user", f"tie {i}") for i in range(80)] + [
        (1, 100, "assistant", "long " * 70_000)
    ]
    input_dfs = create_conversations_df(spark, turns), create_conversations_df(
        spark, [*turns[:90], *turns[91:]]
    )
    (unsplit_pair,) = build_preference_pairs(*input_dfs, tokenizer).collect()
    parts = sorted(
        build_preference_pairs(*input_dfs, tokenizer, turns_per_part=8).collect()
    )
    assert (
        max((part.prompt + part.chosen).count("<|im_start|>") for part in parts) <= 20
    )
    assert (
        sum(part.n_prompt_turns for part in parts) == unsplit_pair.n_prompt_turns == 170
    )
    for column in (
        "prompt",
        "chosen",
        "rejected",
        "prompt_ids",
        "chosen_ids",
        "chosen_mask",
        "rejected_mask",
    ):
        assert [item for part in parts for item in part[column]] == list(
            unsplit_pair[column]
        )


@pytest.mark.parametrize("turns", [[], [(None, None, None, None)]])
def test_empty_or_all_null_input_returns_no_pairs(spark, tokenizer, turns):
    assert (
        collect_sorted_rows(
            build_preference_pairs(
                create_conversations_df(spark, turns),
                create_conversations_df(spark, []),
                tokenizer,
            )
        )
        == []
    )
