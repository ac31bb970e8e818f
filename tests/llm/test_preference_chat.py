from lakeshore.llm.preference_chat import preference_examples

SCHEMA = "conv_id long, turn int, role string, text string, in_chosen boolean, in_rejected boolean"


def render(spark, chosen, rejected):
    messages = [(*m, True, False) for m in chosen] + [(*m, False, True) for m in rejected]
    found = preference_examples(spark.createDataFrame(messages, SCHEMA))
    return {(r["conv_id"], r["part"]): (r["prompt"], *("".join(s["text"] for s in r[c] if s["learn"]) for c in ("chosen", "rejected"))) for r in found.collect()}


# The chat turns below are made up for the tests.
def test_common_turns_are_the_prompt(spark):
    start = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum?")]
    found = render(spark, [*start, (1, 3, "assistant", "Four")], [*start, (1, 3, "assistant", "Five"), (1, 4, "user", "No")])
    prompt = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\nSum?<|im_end|>\n"
    assert found == {(1, 0): (prompt, "Four<|im_end|>\n", "Five<|im_end|>\n")}


def test_missing_sides_nulls_and_repeated_turns(spark):
    chosen = [(1, 0, "assistant", None), (2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (None, None, None, None)]
    rejected = [(2, 0, "assistant", "same"), (3, 0, "assistant", "only here")]
    found = render(spark, chosen, rejected)
    assert found[1, 0] == ("", "<|im_end|>\n", "")
    assert found[2, 0] == ("<|im_start|>assistant\nsame<|im_end|>\n", "", "")
    assert found[3, 0] == ("", "", "only here<|im_end|>\n")
    assert len(found) == 4
    assert render(spark, [], []) == {}


def test_long_conversations_fill_several_parts(spark):
    turns = [(1, i, "assistant", str(i)) for i in range(150)]
    found = render(spark, turns, turns[:100])
    assert sorted(part for _, part in found) == [0, 1, 2]
    said = "".join(found[1, part][0] for part in range(3))
    assert said.count("<|im_start|>") == 100
    assert found[1, 2][1].count("<|im_end|>") == 22


def test_parts_after_a_difference_have_no_prompt(spark):
    turns = [(i, n, "assistant", str(n)) for i in (1, None) for n in range(150)]
    found = render(spark, turns, [t if t[1] != 70 else (*t[:3], "other") for t in turns])
    for i in (1, None):
        assert [found[i, part][0].count("<|im_start|>") for part in range(3)] == [64, 6, 0]
        assert found[i, 2][1] == found[i, 2][2] != ""


def test_a_message_of_both_sides_may_be_one_row(spark):
    rows = [(1, 0, "user", "Hi", True, True), (1, 1, "assistant", "Yes", True, False), (1, 1, "assistant", "No", False, True)]
    (found,) = preference_examples(spark.createDataFrame(rows, SCHEMA)).collect()
    assert found["prompt"] == "<|im_start|>user\nHi<|im_end|>\n"
    assert [s["text"] for s in found["chosen"]] == ["<|im_start|>assistant\n", "Yes<|im_end|>\n"]


def test_no_row_holds_more_than_its_share_whatever_ids_and_turns_are(spark):
    rows = [(None, i % 20, "user", f"{i}", True, True) for i in range(1000)]
    rows += [(1, None, "assistant", f"{i}", True, i > 0) for i in range(300)]
    rows += [(2, 5, "assistant", f"{i}", False, True) for i in range(300)] * 2
    found = preference_examples(spark.createDataFrame(rows, SCHEMA)).collect()
    held = {None: 0, 1: 0, 2: 0}
    for r in found:
        n = r["prompt"].count("<|im_end|>") + max(len(r["chosen"]), len(r["rejected"])) // 2
        assert n <= 64
        held[r["conv_id"]] += n
    assert held[None] == 1000 and held[2] == 300 and 300 <= held[1] <= 301
    assert sorted(r["part"] for r in found if r["conv_id"] == 2) == [0, 1, 2, 3, 4]
