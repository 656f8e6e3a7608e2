"""Best-fit packing of tokenized documents into sequences by a grouping genetic algorithm.

Pieces are dealt at random into groups of about GROUP_PIECES, and every group
is packed by several islands that work apart.  An island breeds packings:
crossover puts whole well-filled sequences of one parent into the other, drops
the sequences that now hold a piece twice, and places the displaced pieces by
best fit.  Then each island gets the best packing of its neighbour and goes
on, and the best packing of each group counts.

Every group ends with a sequence or two that its own pieces cannot fill.  So the
emptiest sequences of POOLED groups are put together and bred once more, which
never leaves more sequences than before.
"""

from __future__ import annotations

import base64
import math
import os
import random
import zlib
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socwatch.llm.texts import map_columns
from socwatch.runtime import materialize

CAPACITY = 1024
END = 2
GROUP_PIECES = 2048
ISLANDS = 2
POPULATION = 4
GENERATIONS = 12
#: So many groups pool their emptiest sequences, each one in POOLED of its own, which makes a group of about the same size.
POOLED = 16
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Strings that stand for one token of that vocabulary, also inside texts; its file does not list them.
SPECIAL = {"<|endoftext|>": 50256}

Packing = list[list[int]]


@cache
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(vocabulary), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32.

    ``vocabulary`` is a file of byte-level tokens and their ranks, found at
    that path on every machine.  A document is its token ids and then END; a
    null text counts as empty.  A document longer than ``capacity`` is cut so
    that every piece but the first is full.
    """

    def cut(texts: list[str]) -> list[list[list[dict]]]:
        encoding, made = _encoding(vocabulary), []
        for text in texts:
            ids = np.array([*encoding.encode(text, allowed_special="all"), END], dtype="<u4")
            bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            made.append(
                [{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])} for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            )
        return [made]

    struct = "pieces array<struct<piece:int, start:long, length:long, ids_crc32:long>>"
    return map_columns(documents, ["text"], struct, cut, keep=["doc_id"]).select("doc_id", F.inline("pieces"))


def best_fit(packing: Packing, pieces: list[int], lengths: list[int], capacity: int) -> Packing:
    """Put each of ``pieces``, longest first, into the fullest sequence with room for it, or into a new one."""
    room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a sequence has room r
    for at, own in enumerate(packing):
        left = capacity - sum(map(lengths.__getitem__, own))
        room.setdefault(left, []).append(at)
        rooms |= 1 << left
    for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        enough = rooms >> length
        if enough:
            left = length + (enough & -enough).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
            packing[at].append(piece)
        else:
            left, at = capacity, len(packing)
            packing.append([piece])
        room.setdefault(left - length, []).append(at)
        rooms |= 1 << (left - length)
    return packing


def crossover(one: Packing, other: Packing, lengths: list[int], capacity: int, chance: random.Random) -> Packing:
    """A packing with well-filled sequences of ``other`` put whole into ``one``."""
    fullest = sorted(other, key=lambda own: sum(map(lengths.__getitem__, own)), reverse=True)[: max(1, len(other) // 2)]
    first = chance.randrange(len(fullest))
    injected = fullest[first : first + chance.randint(1, len(fullest))]
    inside = {piece for own in injected for piece in own}
    kept = [own for own in one if inside.isdisjoint(own)]
    displaced = [piece for own in one if not inside.isdisjoint(own) for piece in own if piece not in inside]
    return best_fit([list(own) for own in (*injected, *kept)], displaced, lengths, capacity)


def _cost(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences are better; among equals, those that are full and leave room in few others."""
    return len(packing), -sum(sum(map(lengths.__getitem__, own)) ** 2 for own in packing)


def evolve(lengths: list[int], seed: int, migrants: tuple[Packing, ...] = (), capacity: int = CAPACITY) -> Packing:
    """Breed packings of pieces of the given lengths, from ``migrants`` and best fit; stop when none can have fewer sequences."""
    chance = random.Random(seed)
    least = max(math.ceil(sum(lengths) / capacity), sum(2 * length > capacity for length in lengths))
    people = [best_fit([], list(range(len(lengths))), lengths, capacity), *map(list, migrants)]
    if min(map(len, people)) > least:
        while len(people) < POPULATION:
            some = chance.sample(range(len(lengths)), len(lengths) // 2)
            rest = set(range(len(lengths))).difference(some)
            people.append(best_fit(best_fit([], some, lengths, capacity), list(rest), lengths, capacity))
        people.sort(key=lambda p: _cost(p, lengths))
        for _ in range(GENERATIONS):
            if len(people[0]) <= least:
                break
            one, other = chance.sample(people, 2)
            people[-1] = crossover(one, other, lengths, capacity, chance)
            people.sort(key=lambda p: _cost(p, lengths))
    return min(people, key=lambda p: _cost(p, lengths))


def _bred(groups: DataFrame, capacity: int) -> DataFrame:
    """The best packing of each group: _group, _sequence (from 0, emptiest first), _sequences (their number) and _own (pieces).

    ``groups`` has a _group and its pieces as they are packed so far: _given, an array of pieces for each sequence.
    """
    listed = groups.select("_group", F.flatten("_given").alias("_pieces"), F.transform("_given", F.size).alias("_sizes"))
    islands = listed.withColumn("_lengths", F.col("_pieces.length")).withColumn("_island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))

    def epoch(lengths: list, group: list, island: list, *migrants: list) -> tuple[list, list, list]:
        best = [
            evolve(own, seed=g * ISLANDS + i + len(migrants), migrants=tuple(guests), capacity=capacity)
            for own, g, i, *guests in zip(lengths, group, island, *migrants, strict=True)
        ]
        costs = [_cost(packing, own) for packing, own in zip(best, lengths, strict=True)]
        ordered = [sorted(packing, key=lambda s, own=own: sum(own[p] for p in s)) for packing, own in zip(best, lengths, strict=True)]
        return ordered, [n for n, _ in costs], [rank for _, rank in costs]

    def begin(lengths: list, group: list, island: list, sizes: list) -> tuple[list, list, list]:
        bounds = [[0, *accumulate(own)] for own in sizes]
        return epoch(lengths, group, island, [[list(range(a, b)) for a, b in pairwise(own)] for own in bounds])

    kept, made = ["_group", "_island", "_pieces", "_lengths"], "_packing array<array<int>>, _sequences int, _rank long"
    first = map_columns(islands, ["_lengths", "_group", "_island", "_sizes"], made, begin, keep=kept)
    ring = Window.partitionBy("_group").orderBy("_island")
    guest = F.coalesce(F.lead("_packing").over(ring), F.first("_packing").over(ring))
    second = map_columns(first.withColumn("_guest", guest), ["_lengths", "_group", "_island", "_packing", "_guest"], made, epoch, keep=kept)
    best = second.withColumn("_place", F.row_number().over(Window.partitionBy("_group").orderBy("_sequences", "_rank", "_island"))).filter("_place = 1")
    own = F.transform("_places", lambda at: F.element_at("_pieces", at + 1)).alias("_own")
    return best.select("_group", "_sequences", "_pieces", F.posexplode("_packing").alias("_sequence", "_places")).select("_group", "_sequence", "_sequences", own)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a length from 1 to ``capacity``.

    Columns of those names are replaced.  Full pieces fill a sequence each.
    Repeated rows are pieces of their own.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = materialize(pieces.select(*columns)).withColumn("_number", F.monotonically_increasing_id())
    short = numbered.filter(F.col("length") < capacity)
    groups = max(1, math.ceil(short.count() / GROUP_PIECES))
    alone = F.array_sort(F.collect_list(F.array(F.struct("_number", *columns)))).alias("_given")
    packed = materialize(_bred(short.groupBy(F.pmod(F.xxhash64("_number"), F.lit(groups)).alias("_group")).agg(alone), capacity))
    loose = F.col("_sequence") * POOLED < F.col("_sequences")
    pool = (F.lit(groups) + F.floor(F.col("_group") / POOLED)).alias("_group")
    repacked = _bred(packed.filter(loose).groupBy(pool).agg(F.array_sort(F.collect_list("_own")).alias("_given")), capacity)
    sequences = packed.filter(~loose).unionByName(repacked).withColumn("sequence_id", F.shiftleft("_group", 32) + F.col("_sequence"))
    places = sequences.select("sequence_id", "_own", F.posexplode("_own").alias("_place", "_piece"))
    before = F.aggregate(F.slice("_own", F.lit(1), F.col("_place")), F.lit(0).cast("long"), lambda total, piece: total + piece["length"])
    placed = places.select(*(F.col("_piece")[c].alias(c) for c in columns), "sequence_id", before.alias("offset"))
    full = numbered.filter(F.col("length") >= capacity)
    return placed.unionByName(full.select(*columns, (-F.col("_number") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
