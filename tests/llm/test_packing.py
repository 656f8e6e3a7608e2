import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from socwatch.llm import packing
from socwatch.llm.queries import vocabulary_file


def test_pieces_hold_the_ids_of_the_tokenizer(documents):
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["<|endoftext|>", "a<|endoftext|> b <|endoftext", "<|endoftext|><|endoftext|>\n"]
    documents = documents.select("doc_id", "text").union(documents.sparkSession.createDataFrame([(900 + n, t) for n, t in enumerate(odd)], "doc_id long, text string"))
    want = Counter()
    for row in documents.collect():
        ids = np.array([*plain.encode(row["text"] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        first = (len(ids) - 1) % 1024 + 1
        for piece, start in enumerate([0, *range(first, len(ids), 1024)]):
            part = ids[start : start + 1024] if piece else ids[:first]
            want[row["doc_id"], piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(map(tuple, packing.token_pieces(documents, vocabulary_file()).collect())) == want


@settings(deadline=None, max_examples=30)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=60), st.integers(0, 9))
def test_packings_are_whole_and_no_worse_than_best_fit(lengths, seed):
    best = packing.evolve(lengths, seed, capacity=100)
    assert sorted(piece for own in best for piece in own) == list(range(len(lengths)))
    assert max(sum(lengths[p] for p in own) for own in best) <= 100
    assert len(best) <= len(packing.best_fit([], list(range(len(lengths))), lengths, 100))


def test_crossover_keeps_every_piece_once():
    lengths = [60, 50, 50, 40, 30, 30, 20, 20]
    one, other = [[0, 3], [1, 4, 6], [2, 5, 7]], [[1, 2], [0, 4], [3, 5, 6], [7]]
    for seed in range(20):
        child = packing.crossover(one, other, lengths, 100, random.Random(seed))
        assert sorted(p for own in child for p in own) == list(range(8))
        assert any(own in child for own in other)


def test_groups_share_what_they_cannot_fill(spark, monkeypatch):
    """Many small groups leave fewer sequences together than best fit leaves in each."""
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    chance = random.Random(3)
    rows = [(n, chance.randint(1, 60)) for n in range(1200)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length long"), capacity=100).toPandas()
    assert sorted(zip(packed.doc_id, packed.length, strict=True)) == rows
    assert packed.groupby("sequence_id").length.sum().max() <= 100
    alone = sum(len(packing.best_fit([], list(range(40)), [n for _, n in rows[at : at + 40]], 100)) for at in range(0, len(rows), 40))
    least = sum(length for _, length in rows) / 100
    assert packed.sequence_id.nunique() - least < (alone - least) / 2


def test_sequences_are_gapless_and_few(documents, no_documents):
    packed = packing.pack(packing.token_pieces(documents, vocabulary_file())).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 1024
    assert packed.sequence_id.nunique() <= math.ceil(packed.length.sum() / 1024) + 1
    assert packing.pack(packing.token_pieces(no_documents, vocabulary_file())).count() == 0
