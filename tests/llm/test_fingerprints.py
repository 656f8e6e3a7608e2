import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from socwatch.llm import fingerprints as fp
from tests.llm.conftest import prose


@given(st.lists(st.text(alphabet="ab é𝄞", max_size=60), max_size=8))
def test_equal_texts_have_equal_fingerprints_in_any_company(texts):
    assert fp.fingerprints(texts) == [fp.fingerprints([t])[0] for t in texts]


def test_likeness_follows_what_is_shared():
    a, b = prose(1, 800), prose(2, 800)
    half, moved = a[: len(a) // 2] + b[: len(b) // 2], "Some words before. " + a
    like = fp.likeness(fp.fingerprints([a] * 4), fp.fingerprints([a, moved, half, b]))
    assert like[0] == 1 and like[1] > 0.9 and 0.2 < like[2] < 0.6 and like[3] < 0.1
    assert fp.likeness(fp.fingerprints(["", ""]), fp.fingerprints(["", "text"])).tolist() == [1, 0]


def test_long_texts_are_parsed_alone():
    long = prose(3, 1000) * 300
    assert len(long) > fp.CHARS_AT_ONCE
    assert fp.fingerprints(["x", long, "y"])[1] == fp.fingerprints([long])[0]


def test_every_row_has_a_fingerprint(documents, no_documents):
    found = fp.add_fingerprints(documents)
    assert found.filter(f"length(fingerprint) = {4 * fp.SLOTS}").count() == documents.count()
    assert fp.add_fingerprints(no_documents).count() == 0


def plain_phrases(names):
    """Where phrases begin among symbols, decided one symbol at a time; runs of equal symbols count as one."""
    runs = [k for k, name in enumerate(names) if k == 0 or name != names[k - 1]]
    factor = int(fp._FACTORS[0])
    labels = [(names[k] + (end - k - 1) * factor) % 2**64 for k, end in zip(runs, [*runs[1:], len(names)], strict=True)]
    for toss in range(fp.TOSSES):
        tossed = []
        for k, label in enumerate(labels):
            differ = label ^ (labels[k - 1] if k else 0)
            place = (differ & -differ).bit_length() - 1 if differ else 8 * (toss > 0)
            tossed.append(2 * place + (label >> place & 1))
        labels = tossed
    return [runs[k] for k, x in enumerate(labels) if k == 0 or (x < labels[k - 1] and x <= (labels[k + 1] if k + 1 < len(labels) else 0))]


def test_phrases_begin_where_a_symbol_by_symbol_parse_begins_them():
    chance = np.random.default_rng(8)
    texts = [chance.integers(1, top, size, dtype=np.uint64) for top, size in ((3, 50), (2**63, 400), (9, 1), (20, 300), (2, 7))]
    firsts = np.cumsum([0, *map(len, texts)])[:-1]
    names, starts = fp.next_level(np.concatenate(texts), firsts)
    counts = np.diff(starts, append=len(names))
    assert counts.tolist() == [len(plain_phrases(t.tolist())) for t in texts]
    apart = [fp.next_level(t, np.array([0]))[0].tolist() for t in texts]
    assert names.tolist() == [name for own in apart for name in own]
