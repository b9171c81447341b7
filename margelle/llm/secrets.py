"""Finding credentials in whole texts.

Three patterns name the usual forms. Beyond them, a string near a word such as
"credential" is reported when it is not made of words and zstandard, primed with
the text around it and with common identifiers, needs nearly as many bytes for it
as its alphabet allows. Where prose around it makes its characters costly, that
cost alone is enough.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
    r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(
    r"(?:bearer|authori[sz]ation|credential|private|passphrase|password|passwd|pwd|secret|token|key|session|signature|signing|access|cookie)", re.I
)
# The rest of the identifier that holds a sensitive word; a value joined to the word by + or / has none.
NAME_REST = re.compile(r"[A-Za-z0-9_-]*(?=[^A-Za-z0-9_+/-]|$)")
# Shorter values than SURE_VALUE must mix letters and digits, as few words do.
LEAST_VALUE, SURE_VALUE = 10, 16
VALUE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_VALUE)
LEAST_ASSIGNED = 6

# How far after a sensitive word, or the identifier that holds it, a value may start, and how much text around it primes the compressor.
REACH, AROUND = 40, 600
# Compressed bytes that each character of a random string adds at least: amid prose, and
# anywhere, as a share of the entropy of its alphabet (short strings vary by a byte or two).
NOVELTY, ENTROPY_SHARE = 0.8, 0.7
# Letter pairs that make up four fifths of those in English words and identifiers, and
# the share of a string's pairs from which it counts as made of words.
WORD_PAIRS = frozenset(
    (
        "ab ac ad ag ai al am an ap ar as at ba be bl bu ca ce ch ck cl co cr ct da de di do ea ec ed ee ef eg el em en ep er es et ev "
        "ex fi fo ge ha he hi ho ht ia ic id ie ig il im in io is it ke la le li ll lo ls lt lu ma me mi mo mp na nc nd ne ng ni no ns "
        "nt oc od ol om on oo op or os ot ou ow pa pe pl po pr pt py ra rc rd re ri rm ro rr rs rt ry sc se sh si so sp ss st su ta tc "
        "te th ti to tr ts tt tu ty ue ui ul um un up ur us ut va ve vi xe xt yp"
    ).split()
)
WORDY = 0.55
# Names in one case with separators; a random string hardly ever looks so.
NAME = re.compile(r"[_-]*(?:[a-z]+(?:[_-]+[a-z]+)+|[A-Z]+(?:[_-]+[A-Z]+)+|(?<=[_-])(?:[a-z]+|[A-Z]+))[_-]*")
IDENTIFIERS = (
    "access_key_id secret_access_key session_token authorization bearer private_key public_key client_id client_secret "
    "credential signature certificate user_name password default_value application_name configuration environment "
    "development production database_connection_string service_account request_header response_body content_type "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ example placeholder changeme localhost"
)

Span = tuple[int, int, str]
KINDS = ("assign", "access", "hex", "novel")


def entropy_bytes(value: str) -> float:
    """Bytes that a random string of this length and alphabet carries."""
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        size = 16
    else:
        size = sum(n for kind, n in (("[0-9]", 10), ("[a-z]", 26), ("[A-Z]", 26), ("[^0-9A-Za-z]", 2)) if re.search(kind, value))
    return len(value) * math.log2(size) / 8


def made_of_words(value: str) -> bool:
    if NAME.fullmatch(value):
        return True
    letters = re.sub(r"[^0-9a-z]+", " ", value.lower())
    pairs = [a + b for a, b in zip(letters, letters[1:]) if " " not in (a, b)]
    return sum(pair in WORD_PAIRS for pair in pairs) >= WORDY * len(pairs)


class NoveltyScorer:
    """Compressed bytes a string adds to the text around it."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        import zstandard

        words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=9, dict_data=words).compress

    def added_bytes(self, around: str, value: str) -> int:
        base = around.encode()
        return len(self.compress(base + b"\n" + value.encode())) - len(self.compress(base + b"\n"))

    def is_random(self, around: str, value: str) -> bool:
        if value.isdigit() or len(value) < SURE_VALUE and not re.search("[0-9].*[A-Za-z]|[A-Za-z].*[0-9]", value):
            return False
        added = self.added_bytes(around, value)
        if added >= NOVELTY * len(value) and any(c.isdigit() for c in value):
            return True
        return added >= ENTROPY_SHARE * entropy_bytes(value) and not made_of_words(value)


def base_spans(text: str) -> list[Span]:
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _values(runs: list[tuple[int, int]], ends: list[int], at: int) -> Iterator[tuple[int, int]]:
    """The parts behind `at` of all runs of value characters within reach of it."""
    for k in range(bisect_right(ends, at), len(runs)):
        start, end = max(runs[k][0], at), runs[k][1]
        if start > at + REACH:
            return
        if end - start >= LEAST_VALUE:
            yield start, end


def novel_spans(text: str, known: list[Span], scorer: NoveltyScorer) -> list[Span]:
    """Random-looking values after sensitive words, apart from `known` spans.

    Every value in reach is measured, first those behind the whole identifier and
    then those right behind the word, as a value may be joined to it.
    """
    words = [m.end() for m in SENSITIVE.finditer(text)]
    runs = [m.span() for m in VALUE.finditer(text)] if words else []
    ends = [end for _, end in runs]
    tried, found = set(), []
    for word in words if runs else []:
        name = NAME_REST.match(text, word)
        for at in (name.end() if name else word, word):
            for start, end in _values(runs, ends, at):
                if (start, end) in tried:
                    continue
                tried.add((start, end))
                if any(a < end and start < b for a, b, _ in known) or any(a < end and start < b for a, b, _ in found):
                    continue
                around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
                if scorer.is_random(around, text[start:end]):
                    found.append((start, end, "novel"))
    return found


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


def redacted(text: str, spans: list[Span], mark: str) -> str:
    """The text with each run of overlapping spans replaced by `mark`."""
    out, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def all_spans(text: str, scorer: NoveltyScorer) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those together with the random-looking values."""
    base = base_spans(text)
    return base, base + novel_spans(text, base, scorer)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scorer = NoveltyScorer()
    for batch in batches:
        out = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            base, spans = all_spans(text.as_py() or "", scorer)
            kinds = [kind for _, _, kind in base]
            digest = hashlib.sha256(_written(base).encode()).hexdigest()
            out.append((doc, *(kinds.count(k) for k in KINDS[:3]), digest, _written(spans)))
        if out:
            types = [pa.int64()] * 4 + [pa.string()] * 2
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text, one row per row of `docs`.

    `n_assign`, `n_access` and `n_hex` count the patterns' matches; `spans` lists
    all finds as kind:start:end in code points, by start, and `base_sha256` is
    the digest of the patterns' part of that list. A null or empty text has none.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return rows.mapInArrow(_scanned, schema)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """`docs` with every secret in `text` replaced by `mark`; all else stays."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = NoveltyScorer()
        for batch in batches:
            texts = [t if not t else redacted(t, all_spans(t, scorer)[1], mark) for t in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(cleaned, docs.schema)
