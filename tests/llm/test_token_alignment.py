import hashlib
import os
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from socwatch.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain():
    """Ids and ends of all tokens by the plain tokenizers, or nothing where they do not spell the text."""
    bytewise = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(hidden)}

    def tokens(text):
        a = [(k, bytes(byte_of[c] for c in bytewise.id_to_token(k))) for k in bytewise.encode(" " + text, add_special_tokens=False).ids]
        b = [(k, bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode()) for k in pieces.encode(text)]
        whole = (" " + text).encode()
        good = text and all(b"".join(x for _, x in side) == whole for side in (a, b))
        ends = [[(k, e) for (k, _), e in zip(side, np.cumsum([len(x) for _, x in side]).tolist(), strict=True)] for side in (a, b)]
        return ends if good else [[], []]

    return tokens


def brute_force(texts, tokens):
    """Every field by comparing all tokens with all tokens."""
    aligned, counts = [], Counter()
    for text in texts:
        a, b = tokens(text or "")
        links = [(i, j) for i, e in zip((i for i, _ in a), range(len(a)), strict=True) for j in _overlapping(a, e, b)]
        cuts = sorted({e for _, e in a} & {e for _, e in b})
        groups = [[[str(i) for i, e in side if low < e <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts, strict=False)]
        listed = ";".join("|".join(map(",".join, g)) for g in groups)
        counts.update(links)
        aligned.append((len(a), len(b), len(cuts), len(links), hashlib.sha256(listed.encode()).hexdigest() if a else "", links))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(*own, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for *own, links in aligned]


def _overlapping(a, k, b):
    low, high = a[k - 1][1] if k else 0, a[k][1]
    starts = [0, *(e for _, e in b)]
    return [j for (j, e), s in zip(b, starts, strict=False) if s < high and e > low]


ODD = ["", None, " ", "  two  spaces ", "a\n b\n\n  c \n", "tab\t x　 y", "déjà vu ☃ 𝄞", "a▁b is no space", "<s> </s> <|endoftext|>", "x" * 300, "\x00 \x1c y", "end "]


@pytest.mark.parametrize("chunk", [7, 1 << 16])
def test_alignment_equals_a_plain_comparison(spark, plain, chunk):
    texts = [*ODD, "The cat sat on the mat, didn't it? " * 5, "The cat sat on the mat.", "The cat sat on the mat."]
    rows = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    found = ta.align_tokens(rows, *FILES, chunk=chunk).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == brute_force(texts, plain)


def test_odd_tables(documents, no_documents):
    found = ta.align_tokens(documents, *FILES).toPandas()
    assert len(found) == documents.count()
    assert (found.n_links == found.n_a + found.n_b - found.n_groups).all() and (found.n_best <= found.n_links).all()
    assert ta.align_tokens(no_documents, *FILES).count() == 0


PIECES = st.lists(st.sampled_from(["the", " ", "  ", "\n", "cat's", "12", ".", "é", "☃", "<s>", "\t"]), min_size=1, max_size=40).map("".join)


@settings(deadline=None, max_examples=100)
@given(PIECES, st.integers(1, 9), st.randoms())
def test_fragments_join_in_any_order(text, chunk, chance):
    t = ta.tokenizers(*FILES)
    a, b, _ = t.encode(" " + text, text)
    whole = ta.Tokens(*(np.array(x, dtype=np.int64) for x in (a, np.cumsum(t.a_sizes[a]), b, np.cumsum(t.b_sizes[b]))))
    parts, rest = [], whole
    for at in range(chunk, len(text.encode()), chunk):
        part, rest = rest.cut(at)
        parts.append(t.fragment(part))
    parts.append(t.fragment(rest))
    in_order = reduce(t.joined, parts)
    while len(parts) > 1:
        k = chance.randrange(len(parts) - 1)
        parts[k : k + 2] = [t.joined(*parts[k : k + 2])]
    for own in (in_order, parts[0]):
        groups = t.close(own.prefix).then(own.closed)
        assert groups.text == t.close(whole).text and (groups.links == t.close(whole).links).all() and not len(own.suffix.a)


@settings(deadline=None, max_examples=100)
@given(PIECES, st.integers(1, 9))
def test_ranges_have_the_tokens_of_the_whole(text, chunk):
    t = ta.tokenizers(*FILES)
    parts = ta.byte_ranges(text, chunk)
    found = [[], []]
    for p in parts:
        found[0] += t.encode(p["a_text"], "")[0]
        found[1] += t.encode("", p["b_text"][1:])[1] if p["b_text"] else []
    assert found == list(t.encode(" " + text, text)[:2])
