"""Secret scans: fixed patterns, and a linear-chain conditional random field for secrets they miss.

The field tags tokens as the begin of a secret, inside one or outside.  It
looks at a token's shape, at the words around it and at the whole file.  Its
labels come from the fixed patterns, over a bounded sample of documents, and from
invented lines, so it learns what secrets look like and then finds them where no
pattern fits, for instance after a word that the patterns do not know.

Chains cover the text around words that announce a secret and around tokens that
could be one by their shape.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socwatch.llm.texts import map_columns

KINDS = ("assign", "access", "hex", "model")
_FLAGS = re.ASCII | re.IGNORECASE
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _FLAGS)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Found in every text with a match of the three, as Spark writes patterns.
ANY_BASE = rf"(?i:{ASSIGN.pattern[:-2]}{{6}}))|{ACCESS.pattern}|{HEX.pattern}"

TOKEN = re.compile(r"[\w+/.-]+|[^\w\s]")
#: Characters before and after a candidate or an announcing word that belong to its chain.
AROUND = 48
#: Words that announce a secret, on their own or as a part of a name such as DB_PASSWORD.
ANNOUNCING = frozenset(
    "password passwd passphrase pwd secret token key apikey auth authorization bearer credential credentials private access"
    " accesskey accesstoken authtoken clientsecret privatekey secretkey".split()
)
_PART = re.compile(r"[^\W_]+")
_REST = re.compile(r"[\w+/.-]*")
#: Where a chain can open: an announcing word, a token with a digit, or a long one.
OPENING = re.compile(rf"(?<![^\W_])(?:{'|'.join(sorted(ANNOUNCING, key=len, reverse=True))})(?![^\W_])|(?<![\w+/.-])(?:[^\W\d]|[+/.-])*+(?:\d[\w+/.-]*|(?<=[\w+/.-]{{16}}))", re.IGNORECASE)
OUTSIDE, BEGIN, INSIDE = range(3)
#: Tokens of a piece that the field learns from, and tokens that are decoded at once.
LESSON, DECODED = 32, 100_000


class Secret(NamedTuple):
    """A match from ``start`` to ``end`` (code points), whose secret part begins at ``value``."""

    start: int
    kind: str
    end: int
    value: int


@dataclass(frozen=True)
class Learning:
    """``documents`` bounds the sample that the weights are fitted to."""

    documents: int = 10_000
    steps: int = 60
    rate: float = 0.3
    penalty: float = 1e-3


def base_secrets(text: str) -> list[Secret]:
    """Matches of the fixed patterns, from left to right within a kind, by start and then kind."""
    found = [Secret(m.start(), "assign", m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Secret(m.start(), "access", m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [Secret(m.start(), "hex", m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def announces(token: str) -> bool:
    return any(part in ANNOUNCING for part in _PART.findall(token.lower()))


def could_be_secret(token: str) -> bool:
    """Letters with digits from six characters on; from sixteen on, also digits alone or small letters with capitals among them."""
    if any(map(token.__contains__, string.digits)):
        return len(token) >= 16 or len(token) >= 6 and any(map(str.isalpha, token))
    return len(token) >= 16 and not token[1:].islower() and not token.isupper()


def chains(text: str) -> list[list[tuple[int, int]]]:
    """Tokens (start, end) around each announcing word and each token that could be a secret; close ones share a chain."""
    spans: list[list[int]] = []
    for m in OPENING.finditer(text):
        if could_be_secret(m[0]) or announces(m[0]):
            start, end = max(0, m.start() - AROUND), m.end() + AROUND
            if spans and end <= spans[-1][1]:
                continue
            end = _REST.match(text, min(end, len(text))).end()  # a token is not cut
            if spans and start <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([start, end])
    return [[m.span() for m in TOKEN.finditer(text, *span)] for span in spans]


def _shape(token: str) -> list[bool]:
    n, digits = len(token), sum(map(str.isdigit, token))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:], strict=False))
    return [
        n < 4, 4 <= n < 12, 12 <= n < 16, 16 <= n < 24, 24 <= n < 40, n >= 40,
        digits == 0, 0 < digits < 0.2 * n, 0.2 * n <= digits < n, digits == n, changes >= 0.2 * n,
        token.islower(), token.isupper(), token.istitle(), any(map(str.islower, token)) and any(map(str.isupper, token)),
        set(token.lower()) <= set("0123456789abcdef"), len(set(token)) >= min(10, n), "." in token, "-" in token, "/" in token or "+" in token,
    ]


FEATURES = 32


def features(text: str, chain: list[tuple[int, int]], many: bool, assigns: bool) -> list[int]:
    """For each token of a chain, its FEATURES as the bits of a number."""
    tokens = [text[a:b] for a, b in chain]
    announced = [announces(t) for t in tokens]
    made = []
    for k, token in enumerate(tokens):
        before, after = tokens[k - 1] if k else "", tokens[k + 1] if k + 1 < len(tokens) else ""
        bits = [
            True, *_shape(token), token in "=:", token in "\"'`", before in ("=", ":"), before in ("\"", "'", "`"), after in ("\"", "'", "`"),
            any(announced[max(0, k - 1) : k]), any(announced[max(0, k - 4) : k]), before == "@" or after == "@", before == "+" or before == ")", many, assigns,
        ]
        made.append(sum(1 << place for place, bit in enumerate(bits) if bit))
    return made


def _prepared(text: str) -> tuple[list[Secret], list[list[tuple[int, int]]], list[list[int]]]:
    base, found = base_secrets(text), chains(text)
    file = len(found) > 3, any(s.kind == "assign" for s in base)
    return base, found, [features(text, chain, *file) for chain in found]


def _tags(base: list[Secret], chain: list[tuple[int, int]]) -> list[int]:
    tags = []
    for a, b in chain:
        own = next((s for s in base if s.value < b and a < s.end), None)
        tags.append(OUTSIDE if own is None else BEGIN if a <= own.value else INSIDE)
    return tags


def _lessons(text: str, base: list[Secret], chain: list[tuple[int, int]], codes: list[int]) -> list[dict]:
    """A chain in pieces of LESSON tokens with their tags.

    Left out are pieces in which a likely secret follows an announcing word but
    no fixed pattern matches it: they would teach that it is none.
    """
    tags, tokens = _tags(base, chain), [text[a:b] for a, b in chain]
    made = []
    for k in range(0, len(chain), LESSON):
        while k < len(tags) and tags[k] == INSIDE:  # begun in the piece before
            k += 1
        part = range(k, min(k + LESSON, len(chain)))
        unclear = any(tags[i] == OUTSIDE and could_be_secret(tokens[i]) and any(map(announces, tokens[max(0, i - 4) : i])) for i in part)
        if part and not unclear:
            made.append({"codes": codes[k : part.stop], "tags": tags[k : part.stop]})
    return made


def invented_lessons(count: int = 1500) -> tuple[list[list[int]], list[list[int]]]:
    """Codes and tags of invented lines, two in three with a random secret: no sample need hold every kind of secret."""
    chance = random.Random(5)
    names = ["password", "pwd", "DB_PASSWORD", "passphrase", "secret", "client_secret", "auth_token", "token", "api_key", "private_key", "credentials", "access_key"]
    forms = ['{} = "{}"', "{} = '{}'", "{}={}", "{}: {}", '"{}": "{}"', "{} {}", "{}: Bearer {}"]
    harmless = ["{} = None", "{} = get_value(request)", "{}: required", "the {} is needed to log in", "a {} of eight characters", "{} = settings.value", "no {} for this room", "{} = \"\"", "{}: string", "{} to the internationalization", "see https://example.org/a1/page2/index.html for the {}", "{} of the A320neo", "private access to Aufmerksamkeitsspanne"]
    plain = ["version v2.10.3", "on 2019-04-17", "about 1500km", "page 12b of 40", "see docs/install/linux.md", "README.md", "10.0.0.12", "number 4929184750172634", "a 1080p screen", "the A320neo", "an x86_64 build", "of H2SO4aq", "https://example.org/b2/c3/list.html", "at www.example4.com/news", "in MacKenzieMcDonaldville"]

    def drawn(letters: str, least: int, most: int) -> str:
        return "".join(chance.choices(letters, k=chance.randint(least, most)))

    def words() -> str:
        return " ".join(drawn(string.ascii_lowercase, 2, 10) for _ in range(chance.randint(0, 6)))

    codes, tags = [], []
    for n in range(count):
        before, after, value = words(), words(), None
        if n % 3:
            value = chance.choice([
                drawn(string.ascii_letters, 4, 9) + drawn(string.digits, 1, 3) + drawn(string.ascii_letters, 1, 4) + drawn(string.digits, 1, 2),
                drawn(string.ascii_letters + string.digits, 16, 44), drawn(string.ascii_letters, 12, 44), drawn(string.ascii_lowercase, 16, 40), drawn("0123456789abcdef", 24, 64),
            ])
            form = chance.choice(forms)
            name = "Authorization" if "Bearer" in form else "Bearer" if form == "{} {}" else chance.choice(names)
            line = form.format(name, value)
        else:
            line = chance.choice(harmless).format(chance.choice(names)) if n % 2 else chance.choice(plain)
        text = f"{before} {line} {after}"
        at = text.index(value) if value else -1
        chain = [m.span() for m in TOKEN.finditer(text)]
        codes.append(features(text, chain, False, n % 2 == 0))
        tags.append([BEGIN if a == at else OUTSIDE for a, _ in chain])
    return codes, tags


def _padded(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as rows of one array, and which of its places are filled."""
    sizes = np.array([len(s) for s in sequences])
    filled = np.arange(max(sizes, default=0)) < sizes[:, None]
    out = np.zeros(filled.shape, dtype=np.int64)
    out[filled] = np.fromiter((x for s in sequences for x in s), dtype=np.int64)
    return out, filled


def _unpacked(codes: np.ndarray) -> np.ndarray:
    return ((codes[..., None] >> np.arange(FEATURES)) & 1).astype(np.float64)


def _summed(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Field:
    """Weights of features per tag, and of each tag after another (-inf: inside never follows outside)."""

    def __init__(self) -> None:
        self.state, self.step = np.zeros((FEATURES, 3)), np.zeros((3, 3))
        self.allowed = np.zeros((3, 3))
        self.allowed[OUTSIDE, INSIDE] = -1e9

    def fit(self, sequences: list[list[int]], tags: list[list[int]], how: Learning) -> Field:
        """Climb the log-likelihood of ``tags`` (gradient from the forward-backward sums, Adagrad steps)."""
        if not sequences:
            return self
        codes, filled = _padded(sequences)
        seen, told = _unpacked(codes), np.eye(3)[_padded(tags)[0]] * filled[..., None]
        both = filled[:, 1:, None, None] * told[:, :-1, :, None] * told[:, 1:, None, :]
        sizes = [np.zeros_like(self.state) + 1e-8, np.zeros_like(self.step) + 1e-8]
        for _ in range(how.steps):
            scores, moves = seen @ self.state, self.step + self.allowed
            ahead, back = np.empty_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0] + np.array([0, 0, -1e9])
            for t in range(1, scores.shape[1]):
                ahead[:, t] = np.where(filled[:, t, None], scores[:, t] + _summed(ahead[:, t - 1, :, None] + moves, 1), ahead[:, t - 1])
            for t in range(scores.shape[1] - 2, -1, -1):
                back[:, t] = np.where(filled[:, t + 1, None], _summed(moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2), 0)
            total = _summed(ahead[:, -1], 1)[:, None, None]
            chance = np.exp(ahead + back - total) * filled[..., None]
            pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[..., None]) * filled[:, 1:, None, None]
            slopes = np.einsum("btf,bts->fs", seen, told - chance) / len(codes), (both - pairs).sum(axis=(0, 1)) / len(codes)
            for weights, slope, size in zip((self.state, self.step), slopes, sizes, strict=True):
                slope = slope - how.penalty * weights
                size += slope**2
                weights += how.rate * slope / np.sqrt(size)
        return self

    def decode(self, sequences: list[list[int]]) -> list[list[int]]:
        """The likeliest tags of each sequence; those of like length are decoded together, so a long one does not pad all others."""
        order = sorted(range(len(sequences)), key=lambda k: len(sequences[k]))
        tags: list[list[int]] = [[] for _ in sequences]
        while order:
            some = [order.pop()]
            room = DECODED // max(1, len(sequences[some[0]])) - 1
            while order and len(some) <= room:
                some.append(order.pop())
            for k, own in zip(some, self._decode([sequences[k] for k in some]), strict=True):
                tags[k] = own
        return tags

    def _decode(self, sequences: list[list[int]]) -> list[list[int]]:
        """Viterbi's algorithm on sequences, the longest of which has a token or more."""
        codes, filled = _padded(sequences)
        scores, moves = sum(((codes >> k) & 1)[..., None] * self.state[k] for k in range(FEATURES)), self.step + self.allowed
        best, came = scores[:, 0] + np.array([0, 0, -1e9]), []
        for t in range(1, codes.shape[1]):
            ways = best[:, :, None] + moves
            came.append(np.where(filled[:, t, None], ways.argmax(axis=1), np.arange(3)))
            best = np.where(filled[:, t, None], ways.max(axis=1) + scores[:, t], best)
        tags = [best.argmax(axis=1)]
        for way in reversed(came):
            tags.append(way[np.arange(len(codes)), tags[-1]])
        return [row[: len(s)].tolist() for row, s in zip(np.stack(tags[::-1], axis=1), sequences, strict=True)]


def learn_field(documents: DataFrame, how: Learning = Learning()) -> Field:
    """Fit a field to invented lines and to the fixed patterns' matches in at most ``how.documents`` documents.

    Half of the documents are drawn from those with a match, which may be rare,
    and half from all, by a hash of the id.  Pieces of text with and without a
    secret are bounded in the same way.
    """
    half = how.documents // 2

    def drawn(some: DataFrame) -> DataFrame:
        return some.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(half)

    chosen = drawn(documents).union(drawn(documents.filter(F.col("text").rlike(ANY_BASE)))).distinct()

    def examples(texts: list[str]) -> list[list]:
        made = []
        for text in texts:
            base, found, codes = _prepared(text)
            made.append([lesson for own, chain in zip(codes, found, strict=True) for lesson in _lessons(text, base, chain, own)])
        return [made]

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # how.documents ids at most
    rows = map_columns(sample, ["text"], "chains array<struct<codes:array<long>, tags:array<int>>>", examples, keep=["doc_id"])
    pieces = rows.select("doc_id", F.inline("chains")).withColumn("shows", F.array_contains("tags", BEGIN))
    place = F.row_number().over(Window.partitionBy("shows").orderBy(F.xxhash64("doc_id"), "codes", "tags"))
    found = pieces.withColumn("place", place).filter(F.col("place") <= half).orderBy("shows", "place").select("codes", "tags").collect()
    codes, tags = invented_lessons()
    return Field().fit([row["codes"] for row in found] + codes, [row["tags"] for row in found] + tags, how)


def find_secrets(texts: list[str], field: Field) -> list[list[Secret]]:
    """All secrets of each text by start and kind: those of the fixed patterns, and the field's that touch none of them."""
    prepared = [_prepared(text) for text in texts]
    tags = iter(field.decode([codes for _, _, own in prepared for codes in own]))
    made = []
    for base, found, _ in prepared:
        added: list[Secret] = []
        for chain in found:
            spans: list[list[int]] = []
            for (a, b), tag in zip(chain, next(tags), strict=True):
                if tag == BEGIN:
                    spans.append([a, b])
                elif tag == INSIDE:
                    spans[-1][1] = b
            added += [Secret(a, "model", b, a) for a, b in spans if not any(s.start < b and a < s.end for s in base)]
        made.append(sorted(base + added, key=lambda s: (s.start, KINDS.index(s.kind))))
    return made


def scan_secrets(documents: DataFrame, how: Learning = Learning()) -> DataFrame:
    """doc_id and secrets (start, kind, end, value) of every row of ``documents``; a null text has none."""
    field = learn_field(documents, how)
    made = "secrets array<struct<start:long, kind:string, end:long, value:long>>"
    return map_columns(documents, ["text"], made, lambda texts: [[[s._asdict() for s in own] for own in find_secrets(texts, field)]], keep=["doc_id"])


def hide_secrets(documents: DataFrame, how: Learning = Learning(), mark: str = "[secret]") -> DataFrame:
    """``documents`` with ``mark`` in place of each secret; n_chars, where there is one, follows.  A null text stays null."""
    field = learn_field(documents, how)

    def hidden(texts: list[str]) -> list[list[str]]:
        made = []
        for text, found in zip(texts, find_secrets(texts, field), strict=True):
            parts, at = [], 0
            for s in sorted(found, key=lambda s: (s.value, -s.end)):
                if s.value >= at:
                    parts += [text[at : s.value], mark]
                at = max(at, s.end)
            made.append("".join([*parts, text[at:]]))
        return [made]

    rest = [c for c in documents.columns if c != "text"]
    out = map_columns(documents.withColumn("_null", F.col("text").isNull()), ["text"], "_hidden string", hidden, keep=[*rest, "_null"])
    out = out.withColumn("text", F.when(~F.col("_null"), F.col("_hidden")))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(documents.schema["n_chars"].dataType), "n_chars"))
    return out.select(*documents.columns)
