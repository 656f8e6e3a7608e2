"""Alignment of two tokenizers' tokens over a whole corpus.

Where a token of each tokenizer ends at the same byte, the text can be cut; the
tokens between two cuts form a group, and tokens whose bytes overlap are
linked.  How often two tokens are linked in the corpus tells which token of one
vocabulary stands for which of the other.

A text longer than CHUNK bytes is tokenized in byte ranges by several tasks.  A
range gives a :class:`Fragment`: an open prefix up to its first cut, closed
groups, and an open suffix after its last cut.  :func:`joined` composes
neighbouring fragments; it is associative, so a tree of small joins puts any
text together again.

Counts come back to the documents by way of portions: a task gathers the links
of about PORTION bytes of text and sends every pair of tokens once, so a pair
that stands in every document costs one record a portion.  Within a portion each
distinct word is tokenized once.
"""

from __future__ import annotations

import base64
import hashlib
import pickle
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from socwatch.llm.packing import SPLIT
from socwatch.llm.texts import bound_batches, map_columns
from socwatch.runtime import materialize

CHUNK = 1 << 16
PORTION = 6 << 20
#: Fragments that one task joins at each level of the tree.
FAN = 8
#: Neither tokenizer has a token that goes on from another character into white space (bytes) or a space (pieces).
CUTS = re.compile(r"(?<=\S)[ \n]"), re.compile(r"(?<=\S) ")
PLACES = re.compile(r"(?<=\S)(?= )")
#: Two neighbours before which a text cannot simply be cut.
UNEVEN = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]
#: Words tokenized at once.
RUN = 1 << 12

PACKED = "n_places long, places binary, n_counts long, counts binary, n_links long, links binary"
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class Tokens(NamedTuple):
    """Tokens of both tokenizers in a stretch of text, and the bytes at which they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def cut(self, at: int) -> tuple[Tokens, Tokens]:
        """The tokens that end up to byte ``at``, and the rest."""
        i, j = np.searchsorted(self.a_ends, at, "right"), np.searchsorted(self.b_ends, at, "right")
        sides = [(x[:n], x[n:]) for x, n in zip(self, (i, i, j, j), strict=True)]
        return Tokens(*(s[0] for s in sides)), Tokens(*(s[1] for s in sides))

    def then(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other, strict=True)))


class Groups(NamedTuple):
    """Complete groups: how many, their text with a semicolon after each, and a code for every link."""

    count: int
    text: bytes
    links: np.ndarray

    def then(self, other: Groups) -> Groups:
        return Groups(self.count + other.count, self.text + other.text, np.concatenate([self.links, other.links]))


NO_TOKENS = Tokens(*(np.zeros(0, dtype=np.int64) for _ in range(4)))
NO_GROUPS = Groups(0, b"", np.zeros(0, dtype=np.int64))


class Fragment(NamedTuple):
    """A byte range: tokens up to its first cut (all tokens if it has none), groups, tokens after the last cut.

    ``same`` is false if the tokens do not spell the text.
    """

    prefix: Tokens
    cut: bool
    closed: Groups
    suffix: Tokens
    sizes: tuple[int, int]
    same: bool = True


class Tokenizers:
    """A byte-level vocabulary (tiktoken ranks) and a sentencepiece model."""

    def __init__(self, ranks_file: str, piece_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        n, self.space = self.pieces.vocab_size(), self.pieces.piece_to_id("▁")
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(k) else p.replace("▁", " ").encode() for k, p in ((k, self.pieces.id_to_piece(k)) for k in range(n))]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.a_sizes[rank] = len(token)
        self.b_sizes = np.array([len(p) for p in self.piece_bytes])
        #: Every id followed by a comma, a bar or a semicolon.
        self.names = [b"%d%c" % (k, end) for size in (len(self.a_sizes), n) for end in b",|;" for k in range(size)]

    def encode(self, a_text: str, b_text: str) -> tuple[list[int], list[int], bool]:
        """Ids of ``a_text`` and of a space and ``b_text``, and whether both spell their text."""
        a, b = self.bytewise.encode_ordinary(a_text), self.pieces.encode(b_text) if b_text else [self.space]
        same = b"".join(map(self.piece_bytes.__getitem__, b)) == b" " + b_text.encode() and self.a_sizes[a].sum() == len(a_text.encode())
        return a, b, bool(same)

    def listed(self, t: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For complete groups: the cuts, the name (with its end) of every token in order, and a code for every link."""
        cuts = np.intersect1d(t.a_ends, t.b_ends, assume_unique=True)
        side = np.concatenate([2 * np.searchsorted(cuts, t.a_ends), 2 * np.searchsorted(cuts, t.b_ends) + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        end = np.where(np.diff(side, append=-1) == 0, 0, 1 + side % 2)
        n, m = len(self.a_sizes), len(self.b_sizes)
        names = np.concatenate([t.a, t.b + 3 * n])[order] + end * np.where(side % 2, m, n)
        bounds = np.sort(np.concatenate([t.a_ends, t.b_ends]), kind="stable")
        bounds = bounds[np.diff(bounds, prepend=-1) > 0]
        links = t.a[np.searchsorted(t.a_ends, bounds)] << 32 | t.b[np.searchsorted(t.b_ends, bounds)]
        return cuts, names, links

    def close(self, t: Tokens) -> Groups:
        """Tokens that start at a cut and end at one, as groups."""
        if not len(t.a):
            return NO_GROUPS
        cuts, names, links = self.listed(t)
        return Groups(len(cuts), b"".join(map(self.names.__getitem__, names.tolist())), links)

    def fragment(self, t: Tokens, same: bool = True) -> Fragment:
        cuts = np.intersect1d(t.a_ends, t.b_ends, assume_unique=True)
        sizes = len(t.a), len(t.b)
        if not len(cuts):
            return Fragment(t, False, NO_GROUPS, NO_TOKENS, sizes, same)
        prefix, rest = t.cut(cuts[0])
        middle, suffix = rest.cut(cuts[-1])
        return Fragment(prefix, True, self.close(middle), suffix, sizes, same)

    def joined(self, one: Fragment, other: Fragment) -> Fragment:
        """The fragment of two neighbouring byte ranges."""
        between = self.fragment((one.suffix if one.cut else one.prefix).then(other.prefix))
        sizes, same = (one.sizes[0] + other.sizes[0], one.sizes[1] + other.sizes[1]), one.same and other.same
        suffix = other.suffix if other.cut else between.suffix
        if not one.cut:
            return Fragment(between.prefix, between.cut, between.closed.then(other.closed), suffix, sizes, same)
        if not between.cut:
            return Fragment(one.prefix, True, one.closed, between.prefix, sizes, same)
        closed = reduce(Groups.then, [one.closed, self.close(between.prefix), between.closed, other.closed])
        return Fragment(one.prefix, True, closed, suffix, sizes, same)


@cache
def tokenizers(ranks_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(ranks_file, piece_file)


def byte_ranges(text: str, chunk: int) -> list[dict]:
    """Cut a text for both tokenizers, each at the first place from every multiple of ``chunk`` on that suits it.

    A range has its text for both, without the space that a sentencepiece model
    puts before it, and the bytes before it.
    """
    text, sides = " " + text, []
    for pattern in CUTS:
        found = (pattern.search(text, at) for at in range(chunk, len(text), chunk))
        bounds = [0, *(len(text) if m is None else m.start() for m in found), len(text)]
        parts = [text[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        sides.append(list(zip(parts, accumulate((len(p.encode()) for p in parts), initial=0), strict=False)))
    return [{"part": k, "a_text": a, "a_at": i, "b_text": b, "b_at": j} for k, ((a, i), (b, j)) in enumerate(zip(*sides, strict=True)) if a or b]


class Units(NamedTuple):
    """Stretches of text that can be tokenized apart: tokens and groups of each, their text, links, and whether B spells it."""

    sizes: np.ndarray
    texts: list[bytes]
    links: np.ndarray
    same: np.ndarray


def _digest(text: bytes) -> str:
    return hashlib.sha256(text[:-1]).hexdigest() if text else ""


def words_of(text: str) -> list[str]:
    """``text`` after a space, cut before every space that follows another character than white space."""
    if not text:
        return []
    if text[0] == " " or any(map(text.__contains__, UNEVEN)):
        return PLACES.split(" " + text)
    return [" " + w for w in text.split(" ")]


def align_units(t: Tokenizers, units: list[str]) -> Units:
    """Align the tokens of every unit; units end at cuts, so all are tokenized as one text."""
    spelled, sides = [], ([], [])
    for at in range(0, len(units), RUN):
        own = units[at : at + RUN]
        text = "".join(own)
        found = [t.encode(text, text[1:])]
        if not found[0][2]:
            found = [t.encode(u, u[1:]) for u in own]
        spelled += [same for *_, same in found] if len(found) == len(own) else [True] * len(own)
        for a, b, same in found:
            if same:
                sides[0].append(np.array(a, dtype=np.int64))
                sides[1].append(np.array(b, dtype=np.int64))
    a, b = (np.concatenate([NO_TOKENS.a, *side]) for side in sides)
    tokens = Tokens(a, np.cumsum(t.a_sizes[a]), b, np.cumsum(t.b_sizes[b]))
    ends = np.cumsum([len(u.encode()) if s else 0 for u, s in zip(units, spelled, strict=True)])
    cuts, names, links = t.listed(tokens)
    sizes = np.diff([np.searchsorted(x, ends, "right") for x in (tokens.a_ends, tokens.b_ends, cuts)], axis=1, prepend=0)
    names, at = list(map(t.names.__getitem__, names.tolist())), np.cumsum([0, *(sizes[0] + sizes[1]).tolist()]).tolist()
    return Units(sizes, [b"".join(names[i:j]) for i, j in zip(at, at[1:], strict=False)], links, np.array(spelled, dtype=bool))


def _of_texts(t: Tokenizers, texts: list[str]) -> tuple[Units, list[np.ndarray]]:
    """The distinct words of all texts, aligned once, and the numbers of each text's words."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__
    listed = [np.array([known[w] for w in words_of(x)], dtype=np.int32) for x in texts]
    # A word at the end of a text may end in white space, which could join the next word's.
    words = sorted(known, key=lambda w: w[-1].isspace())
    place = np.zeros(len(words), dtype=np.int32)
    place[list(map(known.__getitem__, words))] = np.arange(len(words))
    even = next((k for k, w in enumerate(words) if w[-1].isspace()), len(words))
    parts = [align_units(t, own) for own in (words[:even], *([w] for w in words[even:])) if own] or [align_units(t, [])]
    sizes, all_texts, links, same = zip(*parts, strict=True)
    units = Units(np.concatenate(sizes, axis=1), [x for own in all_texts for x in own], np.concatenate(links), np.concatenate(same))
    return units, [place[own] for own in listed]


def _of_fragments(t: Tokenizers, fragments: list[bytes]) -> tuple[Units, list[np.ndarray]]:
    """Every whole text as one unit."""
    found = list(map(pickle.loads, fragments))
    groups = [t.close(own.prefix).then(own.closed) if own.same else NO_GROUPS for own in found]
    sizes = np.array([(*own.sizes, g.count) if own.same else (0, 0, 0) for own, g in zip(found, groups, strict=True)]).T.reshape(3, -1)
    return Units(sizes, [g.text for g in groups], np.concatenate([g.links for g in groups]), np.array([own.same for own in found])), list(np.arange(len(found)).reshape(-1, 1))


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte by byte."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _portion(ids: pa.Array, units: Units, texts: list[np.ndarray], number: int, schema: pa.Schema) -> pa.RecordBatch:
    """A row with the documents of a portion, the distinct pairs linked in it, and which pairs each unit links."""
    n_links = units.sizes[0] + units.sizes[1] - units.sizes[2]
    aligned = []
    for own in texts:
        own = own if units.same[own].all() else own[:0]
        a, b, groups = units.sizes[:, own].sum(axis=1).tolist()
        aligned.append((len(own), a, b, groups, a + b - groups, _digest(b"".join(map(units.texts.__getitem__, own.tolist())))))
    places = np.concatenate([own[:n] for own, (n, *_) in zip(texts, aligned, strict=True)])
    pairs, place = np.unique(units.links, return_inverse=True)
    uses = np.repeat(np.bincount(places, minlength=len(n_links)), n_links)
    times = np.bincount(place, weights=uses, minlength=len(pairs)).astype(np.int64)

    def row(values: pa.Array, name: str) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values).cast(schema.field(name).type)

    fields = list(schema.field("aligned").type.value_type)
    columns = [pa.array(c, f.type) for c, f in zip(zip(*aligned, strict=True), fields[1:], strict=True)]
    made = [pa.array([number]), row(pa.StructArray.from_arrays([ids, *columns], fields=fields), "aligned")]
    for numbers in (places, n_links, place):
        made += [pa.array([len(numbers)]), pa.array([_packed(numbers)])]
    return pa.RecordBatch.from_arrays([*made, row(pa.array(pairs), "pairs"), row(pa.array(times), "times")], schema=schema)


def _portions(rows: DataFrame, read: Callable[[Tokenizers, list], tuple[Units, list[np.ndarray]]], files: tuple[str, str]) -> DataFrame:
    """Portions of ``rows`` (doc_id, and a text or whole fragment to ``read``)."""
    bound_batches(rows.sparkSession)
    aligned = ", ".join(["doc_id:" + rows.schema["doc_id"].dataType.simpleString(), "n_units:long", *(c.replace(" ", ":") for c in ALIGNED.split(", "))])
    schema = StructType.fromDDL(f"number long, aligned array<struct<{aligned}>>, {PACKED}, pairs array<long>, times array<long>")
    arrow = to_arrow_schema(schema)
    empty = b"" if rows.schema[1].dataType.typeName() == "binary" else ""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, number = [], [], 0, 0

        def portion() -> pa.RecordBatch:
            return _portion(pa.concat_arrays(ids), *read(tokenizers(*files), texts), number, arrow)

        for batch in batches:
            if batch.num_rows:
                ids.append(batch.column(0))
                texts += [empty if x is None else x for x in batch.column(1).to_pylist()]
                size += batch.column(1).nbytes
                if size > PORTION:
                    yield portion()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield portion()

    return rows.mapInArrow(gather, schema)


def _whole_fragments(long: DataFrame, files: tuple[str, str], chunk: int) -> DataFrame:
    """doc_id and fragment of every text of ``long``, tokenized in ranges and joined in a tree."""
    long = materialize(long).withColumn("number", F.monotonically_increasing_id())
    parts = (long.agg(F.max(F.length("text"))).first()[0] or 0) // chunk + 2
    ranges = "ranges array<struct<part:int, a_text:string, a_at:long, b_text:string, b_at:long>>"
    cut = map_columns(long, ["text"], ranges, lambda texts: [[byte_ranges(x, chunk) for x in texts]], keep=["number"]).select("number", F.inline("ranges"))

    def tokenized(a_texts: list[str], a_at: list[int], b_texts: list[str], b_at: list[int]) -> list[list[bytes]]:
        t, made = tokenizers(*files), []
        for a_text, i, b_text, j in zip(a_texts, a_at, b_texts, b_at, strict=True):
            # Every range but an empty one starts with a space, which the model adds itself.
            a, b, same = t.encode(a_text, b_text[1:]) if b_text else (t.bytewise.encode_ordinary(a_text), [], True)
            a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
            made.append(pickle.dumps(t.fragment(Tokens(a, i + np.cumsum(t.a_sizes[a]), b, j + np.cumsum(t.b_sizes[b])), same)))
        return [made]

    def join_all(groups: list[list[bytes]]) -> list[list[bytes]]:
        t = tokenizers(*files)
        return [[pickle.dumps(reduce(t.joined, map(pickle.loads, own))) for own in groups]]

    spread = cut.repartition("number", "part")
    fragments = map_columns(spread, ["a_text", "a_at", "b_text", "b_at"], "fragment binary", tokenized, keep=["number", "part"])
    while parts > 1:
        near = fragments.groupBy("number", F.floor(F.col("part") / FAN).cast("int").alias("part")).agg(F.array_sort(F.collect_list(F.struct("part", "fragment"))).alias("near"))
        fragments = map_columns(near.withColumn("near", F.col("near.fragment")), ["near"], "fragment binary", join_all, keep=["number", "part"])
        parts = -(-parts // FAN)
    return long.select("number", "doc_id").join(fragments, "number").select("doc_id", "fragment")


def align_tokens(documents: DataFrame, ranks_file: str, piece_file: str, chunk: int = CHUNK) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a sentencepiece model (B) in every text.

    Both files are found at their paths on every machine.  Returns doc_id, the
    numbers of tokens, groups and links, a digest of the groups, and

    * ``n_best``: links whose pair is as common in the corpus as any of its B token,
    * ``count_sum``: the corpus-wide counts of the pairs, summed over all links.

    A text that is null or empty, or that B's tokens do not spell (the model
    changes some characters), has no tokens: its numbers are 0 and its digest is
    the empty string.  Repeated rows count as documents of their own.  Columns
    other than doc_id and text are not read.
    """
    files = ranks_file, piece_file
    rows = documents.select("doc_id", "text")
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = _portions(rows.filter(~long), _of_texts, files)
    whole = _portions(_whole_fragments(rows.filter(long), files, chunk), _of_fragments, files)
    portions = materialize(short.union(whole)).withColumn("number", F.monotonically_increasing_id())

    sent = portions.select("number", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "pair")).select("number", "at", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times"))
    counts = sent.groupBy("pair").agg(F.sum("times").alias("count"))
    # At most as many pairs share a B token as A has tokens.
    best = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    counts = counts.withColumn("best", F.col("count") == best)
    back = sent.join(counts, "pair").groupBy("number").agg(F.collect_list(F.struct("at", "count", "best")).alias("known"))
    packed = [c.split()[0] for c in PACKED.split(", ")]
    made = portions.select("number", "aligned", *packed).join(back, "number", "left").select("aligned", *packed, "known")
    out = StructType.fromDDL(f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {ALIGNED}, n_best long, count_sum long")
    arrow = to_arrow_schema(out)

    def summed(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sums of neighbouring columns, ``sizes`` at a time."""
        totals = np.concatenate([np.zeros((2, 1), dtype=np.int64), np.cumsum(values, axis=1)], axis=1)
        return np.diff(totals[:, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)], axis=1)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                aligned, known = batch["aligned"][k].values, batch["known"][k].values
                places, counts, links = (_unpacked(batch[c][k].as_py(), batch[f"n_{c}"][k].as_py()) for c in ("places", "counts", "links"))
                values = np.zeros((2, len(known or ())), dtype=np.int64)
                if known is not None:
                    at = known.field("at").to_numpy()
                    values[0, at], values[1, at] = known.field("best").to_numpy(zero_copy_only=False), known.field("count").to_numpy()
                of_units = summed(values[:, links], counts)
                totals = summed(of_units[:, places], aligned.field("n_units").to_numpy())
                columns = aligned.flatten()
                yield pa.RecordBatch.from_arrays([columns[0], *columns[2:], *map(pa.array, totals)], schema=arrow)

    return made.mapInArrow(tell, out)
