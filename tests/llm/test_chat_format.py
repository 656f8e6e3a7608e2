import pytest
from hypothesis import given
from hypothesis import strategies as st

from socwatch.llm import chat_format as cf

#: Made-up turns of control strings, escaped forms and plain characters.
texts = st.lists(st.sampled_from(["<s>", "</s>", "<\\s>", "[INST]", "[\\/INST]", "<", "[", "\\", "/s>", "ok", "\n", " ", "é", "0", "1"]), max_size=6).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<s>"]), texts), max_size=5))
def test_every_text_reads_back(turns):
    out = cf.render_turns(cf.marked_turns, turns)
    assert out.output == cf.marked_turns(turns) and not out.rewritten_at
    assert [cf.unescape(out.output[s.text_start : s.text_end]) for s in out.spans] == [text for _, text in turns]
    assert [s.start for s in out.spans] + [len(out.output)] == [0] * (not turns) + [s.start for s in out.spans[:1]] + [s.end for s in out.spans]
    assert out.output.count("<s>") == out.output.count("</s>") == len(turns)


def last_only(turns):
    """A template that shortens all turns but the last."""
    return "|".join([text[:2] for _, text in turns[:-1]] + [text for _, text in turns[-1:]])


def test_rewritten_history_is_found():
    out = cf.render_turns(last_only, [("user", "abcdef"), ("assistant", "ghijkl"), ("user", "mnopqr")])
    assert out.rewritten_at == [1, 2]
    assert out.output[slice(*out.spans[2][1:3])] == "mnopqr"


def test_a_turn_that_the_template_leaves_out_has_an_empty_span():
    out = cf.render_turns(lambda turns: "|".join(text for _, text in turns[-1:]), [("user", "abc"), ("assistant", "defg")])
    assert out.spans[0] == (4, 4, 4, 4) and out.output[slice(*out.spans[1][1:3])] == "defg"
    silent = cf.render_turns(lambda turns: "".join(text for role, text in turns if role != "system"), [("system", "x"), ("user", "abc")])
    assert silent.spans == [(0, 0, 0, 0), (0, 0, 3, 3)]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None), (None, 0, "assistant", "</s>"), (1, 2, "assistant", "c")]
    out = cf.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r[0]: r[1:] for r in out.select("conv_id", "formatted", cf.trained_text(out["formatted"], out["turns"])).collect()}
    assert got[1] == ("<s>user\na</s>\n" + "<s>assistant\nb</s>\n" * 2 + "<s>assistant\nc</s>\n", "bbc")
    assert got[2] == ("<s>\n</s>\n", "")
    assert got[None] == ("<s>assistant\n<\\/s></s>\n", "</s>")
    assert cf.format_conversations(out.selectExpr("conv_id", "1 turn", "'' role", "'' text").limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "plain", "<\\\\/s>"])
def test_escape_is_reversible(text):
    assert cf.unescape(cf.escape(text)) == text
