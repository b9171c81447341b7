"""A hierarchical Pitman-Yor language model over the words before each word.

Every context is a restaurant. The context of a word is the word before it,
within the language last given away by a grammatical word. Its tables are
customers of that language's restaurant, whose tables are customers of one root;
the root draws new words from a letter model. Gibbs sweeps reseat the customers
of every word given all others, and predictive probabilities are averaged over
the sweeps.

That holds after common words. A rarer word has one restaurant for all languages.
There the customers of a word share one table, so its counts are all it takes,
and what it leaves to other words falls to the language's restaurant, which
serves every customer of rarer words' restaurants itself.

Words and their contexts are counted once per block of documents before any
shuffle, and a block gets back only the probabilities of its own words in their
contexts, so no machine holds the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margelle.llm.divergence import COMMON_WORDS
from margelle.llm.words import mix, word_hashes
from margelle.session import new_run_dir

# Languages: none yet, and one for each list of common words.
_LANGUAGES = [line.split() for line in COMMON_WORDS.values()]
_TELLING = {
    word.encode(): number
    for number, words in enumerate(_LANGUAGES, 1)
    for word in words
    if sum(word in others for others in _LANGUAGES) == 1
}
KINDS = len(_LANGUAGES) + 1
# A word that makes up one in so many training tokens is a context of its own.
COMMON = 20_000
SWEEPS, BURN_IN = 3, 1
STRENGTH = 1.0
# Text bytes that are counted and scored together.
BLOCK_BYTES = 8_000_000
# The words of so many tokens are added up and looked up together.
PART_TOKENS = 1_500_000
# Weight of each next byte that a letter context (the four bytes before) has not shown.
UNSEEN_BYTE = 0.02
# Letter contexts share so many rows, which bounds the letter model at 256 cells a row.
LETTER_ROWS = 1 << 15
END = b""  # the token after the last word; no word is empty


def pack(values: np.ndarray) -> bytes:
    """Numbers in few bytes, for `unpack`: first the lowest byte of each, last the highest."""
    if values.dtype.kind == "i" and 0 <= values.min(initial=0) and values.max(initial=0) < 1 << 32:
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return values.dtype.char.encode() + len(data).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(data, asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    kind = np.dtype(packed[:1].decode())
    data = pa.decompress(packed[9:], int.from_bytes(packed[1:9], "little"), "zstd", asbytes=True)
    values = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()
    return values.astype(np.int64) if kind.kind == "u" and kind.itemsize < 8 else values


def rounded(chances: np.ndarray) -> np.ndarray:
    """Chances to 12 binary digits, more than the sweeps tell apart."""
    return ((chances.astype(np.float32).view(np.uint32) + 0x400) & 0xFFFFF800).astype(np.uint32).view(np.float32)


def shortened(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].ravel()


def lengthened(data: np.ndarray) -> np.ndarray:
    hashes = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    hashes[:, :HASH_BYTES] = data.reshape(-1, HASH_BYTES)
    return hashes.view(np.uint64).ravel()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A hash for each word; the end, which no byte stands for, has 0."""
    hashes = np.zeros(len(words), np.uint64)
    hashes[np.array([len(w) > 0 for w in words], bool)] = word_hashes(b" ".join(words))
    return hashes


def pack_words(words: list[bytes]) -> bytes:
    return pack(np.frombuffer(b"".join(w + b" " for w in words), np.uint8))


def unpack_words(packed: bytes) -> pa.Array:
    text = unpack(packed).astype(np.uint8).tobytes()
    return pc.split_pattern(pa.array([text]).view(pa.string()), " ").flatten().view(pa.binary())[:-1]


def tokens(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct lower-cased words of some texts, with the end as the last one;
    the number of each token's word; and how many tokens each text has."""
    texts = texts.combine_chunks().cast(pa.binary()).fill_null(b"").view(pa.string())
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, text = lists.flatten(), np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths())
    full = pc.binary_length(words).to_numpy() > 0  # blanks at either end leave an empty word
    coded, text = words.filter(pa.array(full)).dictionary_encode(), text[full]
    sizes = np.bincount(text, minlength=len(lists)) + 1
    ids = np.full(sizes.sum(), len(coded.dictionary), np.int64)
    ids[np.arange(len(text)) + text] = coded.indices
    return pa.concat_arrays([coded.dictionary.view(pa.binary()), pa.array([END], pa.binary())]), ids, sizes


def marks(words: pa.Array, common: pa.Array) -> np.ndarray:
    """The language that each word gives away (0: none) times the number of places
    of a language, plus the word's number among the common ones (0: rarer)."""
    told = pc.index_in(words, pa.array(list(_TELLING), pa.binary())).fill_null(len(_TELLING)).to_numpy()
    leading = pc.index_in(words, common).fill_null(-1).to_numpy() + 1
    return np.array([*_TELLING.values(), 0])[told] * (len(common) + 1) + leading


class Contexts:
    """Where each token of some texts stands.

    `cells` joins its word with its restaurant. A language's own one is a multiple
    of `width`; those of the common words before it follow. `pairs` joins the
    words of the tokens `after_rarer` with the ones before them.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, marked: np.ndarray, width: int):
        starts = np.cumsum(sizes) - sizes
        before = np.roll(ids, 1)
        found, leading = np.divmod(marked[before], width)
        found[starts] = leading[starts] = 0
        told = found > 0
        told[starts] = True
        language = found[np.maximum.accumulate(np.where(told, np.arange(len(ids)), 0))]
        self.cells = ids * (KINDS * width) + language * width + leading
        rarer = leading == 0
        rarer[starts] = False
        self.after_rarer = np.flatnonzero(rarer)
        self.pairs = before[rarer] * len(marked) + ids[rarer]


def letter_cells(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word, and its end, its letter context with it; and the word."""
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    data = np.frombuffer(bytes(4) + bytes(5).join(words) + bytes(1), np.uint8).astype(np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(word)) + 4 * word + 4  # four zero bytes stand before every word
    before = data[at - 1] | data[at - 2] << 8 | data[at - 3] << 16 | data[at - 4] << 24
    row = mix(before.astype(np.uint64) + np.uint64(1)) % np.uint64(LETTER_ROWS)
    return row.astype(np.int64) << 8 | data[at], word


class LetterModel:
    """The probability of a word's spelling, from the letter contexts of all known words."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        order = np.argsort(cells)
        self.cells, counts = cells[order], counts[order]
        self.rows, first = np.unique(self.cells >> 8, return_index=True)
        totals = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
        row = np.repeat(np.arange(len(first)), np.diff([*first, len(counts)]))
        self.shares = np.log((counts + UNSEEN_BYTE) / (totals[row] + 256 * UNSEEN_BYTE))
        self.rest = np.log(UNSEEN_BYTE / (totals + 256 * UNSEEN_BYTE))

    def logs(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        cells, word = letter_cells(words)
        rest = find(self.rows, self.rest, cells >> 8, np.full(len(cells), -math.log(256)))
        logs = np.bincount(word, find(self.cells, self.shares, cells, rest), len(words))
        return np.maximum(logs, -600).astype(np.float32)  # a spelling of any length stays possible


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables at which the customers of each word sit, seated one after another.

    `fresh` is the weight of a new table. Beyond 64 customers they come in groups
    of a twentieth of those seated, for which the chance of a new table is nearly
    the same.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    open_, seated = np.flatnonzero(customers > 1), 1
    while len(open_):
        group = np.minimum(max(1, seated // 20 if seated >= 64 else 1), customers[open_] - seated)
        chance = fresh[open_] / (fresh[open_] + seated - discount * tables[open_])
        tables[open_] += random.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 20 if seated >= 64 else 1)
        open_ = open_[customers[open_] > seated]
    return tables


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """The value of each wanted key among sorted ones."""
    if not len(keys):
        return missing
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class Restaurants:
    """Totals of all restaurants after a sweep, and the weights they imply."""

    def __init__(self, customers: np.ndarray, tables: np.ndarray, root_tables: float, width: int, discounts: tuple[float, float]):
        self.width, (self.discount, self.upper_discount) = width, discounts
        own = np.arange(len(tables)) % width == 0
        sent_up = np.where(own, 0, tables).reshape(-1, width).sum(axis=1)
        self.customers = customers.astype(float)
        self.customers[own] += sent_up
        # The weight of a new table, before the probability of what is served there.
        self.new = STRENGTH + np.where(own, self.upper_discount, self.discount) * tables
        self.root_customers, self.root_new = tables[own].sum(), STRENGTH + self.upper_discount * root_tables

    def unseen(self) -> tuple[np.ndarray, float]:
        """What each restaurant, and the root, leaves to words never served there."""
        return self.new / (STRENGTH + self.customers), self.root_new / (STRENGTH + self.root_customers)


# What a block of texts has, in packed columns: in one row, the numbers of the words
# of all its texts; and in one for each part of its words, their places with training
# counts (0 where only held-out texts have them), and what follows rarer words, in
# HASH_BYTES of the hashes.
BLOCK = (
    "block long, part long, doc_id array<long>, held_out array<boolean>, sizes binary, ids binary, "
    "words binary, n_places binary, places binary, customers binary, "
    "n_next binary, next binary, next_customers binary"
)
# These tell apart the words that follow one rarer word.
HASH_BYTES = 5
# For every word of a part: its training count and the chance of its spelling; for each
# of its restaurants customers from the text, tables and summed chances; then the same
# of the root.
STATE = (
    "part long, words binary, seen binary, spelling binary, n_places binary, places binary, customers binary, "
    "tables binary, chances binary, root_tables binary, root_chance binary"
)
ANSWERS = "block long, part long, seen binary, marks binary, chances binary, kinds binary, served binary, discount binary"
_KINDS = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}


def _rows(rows: list[dict], columns: str) -> pa.RecordBatch:
    """Rows whose arrays are packed."""
    packed = [{k: pack(v) if isinstance(v, np.ndarray) else v for k, v in row.items()} for row in rows]
    return pa.RecordBatch.from_pylist(packed, pa.schema([(c.split()[0], _KINDS[c.split()[1]]) for c in columns.split(", ")]))


def _unpacked(table: pa.RecordBatch | pa.Table, *packed: str) -> Iterator[list[np.ndarray]]:
    """These columns of each row."""
    for row in zip(*(table[c] for c in packed)):
        yield [unpack(value.as_py()) for value in row]


def _sweep(totals: Restaurants, letters: LetterModel, turn: int):
    """Add the probabilities of the seating at hand, then reseat everyone."""

    def chance(customers, tables, discount, new, above, everyone):
        return (customers - discount * tables + new * above) / (STRENGTH + everyone)

    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            random = np.random.default_rng([turn, part["part"]])  # a repeated task draws the same
            if turn == 1:  # spellings don't change
                part["spelling"] = pack(letters.logs(unpack_words(part["words"]).to_pylist()))
            spelling = np.exp(unpack(part["spelling"]).astype(float))
            places, direct, tables, chances = (unpack(part[c]) for c in ("places", "customers", "tables", "chances"))
            root_tables, root_chance = unpack(part["root_tables"]), unpack(part["root_chance"])
            row = np.repeat(np.arange(len(spelling)), unpack(part["n_places"]))
            own = places % totals.width == 0
            # Each word's entry for a language comes before those for words within it.
            language = np.maximum.accumulate(np.where(own, np.arange(len(places)), 0))

            def served(at: np.ndarray) -> np.ndarray:
                return direct + np.bincount(language[~own], at[~own], len(places)).astype(np.int64)

            customers, new, everyone = served(tables), totals.new[places], totals.customers[places]
            root_customers = np.bincount(row[own], tables[own], len(spelling)).astype(np.int64)
            root = chance(root_customers, root_tables, totals.upper_discount, totals.root_new, spelling, totals.root_customers)
            here = chance(customers, tables, totals.upper_discount, new, root[row], everyone)
            above = np.where(own, root[row], here[language])
            here = np.where(own, here, chance(direct, tables, totals.discount, new, above, everyone))
            if turn > BURN_IN:
                part |= {"chances": (chances + here).astype(np.float32), "root_chance": (root_chance + root).astype(np.float32)}
            if turn <= SWEEPS:
                tables = tables.copy()
                tables[~own] = seat(direct[~own], (new * above)[~own], totals.discount, random)
                tables[own] = seat(served(tables)[own], (new * above)[own], totals.upper_discount, random)
                root_customers = np.bincount(row[own], tables[own], len(spelling)).astype(np.int64)
                root_tables = seat(root_customers, totals.root_new * spelling, totals.upper_discount, random).astype(np.int64)
                part |= {"tables": tables, "root_tables": root_tables}
            yield _rows([part], STATE)

    return swept


def _totals(n_places: int):
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Customers and tables of each restaurant, and last of the root, over all words of a task."""
        sums = np.zeros((2, n_places + 1), np.int64)
        for batch in batches:
            for places, customers, tables, root_tables in _unpacked(batch, "places", "customers", "tables", "root_tables"):
                sums[0, :-1] += np.bincount(places, customers, n_places).astype(np.int64)
                sums[1, :-1] += np.bincount(places, tables, n_places).astype(np.int64)
                sums[1, -1] += root_tables.sum()
        place = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (place, *sums[:, place])], names=["place", "customers", "tables"])

    return summed


SIZES = ("once", "twice", "pairs_once", "pairs_twice", "n_tokens", "n_words")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs with their restaurants that occur once and twice, tokens and words."""
    for batch in batches:
        for seen, customers in _unpacked(batch, "seen", "customers"):
            found = [(seen == 1).sum(), (seen == 2).sum(), (customers == 1).sum(), (customers == 2).sum(), seen.sum(), len(seen)]
            yield pa.RecordBatch.from_arrays([pa.array([int(n)]) for n in found], names=SIZES)


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["words"]:
            if words := unpack_words(packed.as_py()).to_pylist():
                cells, counts = np.unique(letter_cells(words)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], names=["cell", "n"])


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Texts in tables of about BLOCK_BYTES."""
    waiting, size = [], 0
    for batch in batches:
        ends = np.append(0, np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_BYTES - size, "right")) - 1)
            waiting, size = [*waiting, batch.slice(start, stop - start)], size + ends[stop] - ends[start]
            if stop < len(batch) or size >= BLOCK_BYTES:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
            start = stop
    if waiting:
        yield pa.Table.from_batches(waiting)


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's frequent training words; under the end token, of all its
    training tokens, with the tokens of held-out texts beside it.

    Words that fall behind a quarter of the share of a common word are let go, so
    memory is bounded and a count is short by that quarter at most.
    """
    counts, size, others = {}, 0, 0
    for table in _in_blocks(batches):
        words, ids, sizes = tokens(table["text"])
        trained = np.repeat(~table["held_out"].to_numpy(), sizes)
        size, others = size + int(trained.sum()), others + int((~trained).sum())
        found = np.bincount(ids[trained], minlength=len(words))[:-1]
        at = pc.index_in(pa.array(list(counts), pa.binary()), words).fill_null(len(found)).to_numpy()
        found = np.append(found, 0)
        counts = {w: n + int(found[k]) for (w, n), k in zip(counts.items(), at)}
        found[at] = 0
        many = np.flatnonzero(4 * COMMON * found >= max(size, 1))
        counts |= zip(words.take(pa.array(many)).to_pylist(), found[many].tolist())
        counts = {w: n for w, n in counts.items() if 4 * COMMON * n >= size}
    columns = [pa.array([END, *counts], pa.binary()), pa.array([size, *counts.values()]), pa.array([others] + [0] * len(counts))]
    yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "others"])


def _counted(keys: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and how many of each are from training texts."""
    keys = np.sort(keys * 2 + trained)
    first = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
    return keys[first] >> 1, np.add.reduceat(keys & 1, first) if len(first) else first


def _count_blocks(common: pa.Array, n_parts: int):
    width = len(common) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table in enumerate(_in_blocks(batches)):
            block = (TaskContext.get().partitionId() << 32) + number
            words, ids, sizes = tokens(table["text"])
            hashes = hash_words(words.to_pylist())
            # Words are numbered part by part, and the commonest of each part first.
            part = (hashes % np.uint64(n_parts)).astype(np.int64)
            order = np.lexsort((-np.bincount(ids, minlength=len(words)), part))
            words, hashes, part, renumbered = words.take(pa.array(order)), hashes[order], part[order], np.empty(len(order), np.int64)
            renumbered[order] = np.arange(len(order))
            ids, held_out = renumbered[ids], table["held_out"].to_numpy()
            # Stored numbers go round the parts, so that common words have low ones, which take fewer bytes.
            stored = (np.arange(len(words)) - np.searchsorted(part, part)) * n_parts + part
            texts = {"doc_id": table["doc_id"].to_pylist(), "held_out": held_out.tolist(), "sizes": sizes, "ids": stored[ids]}
            yield _rows([{"block": block} | texts], BLOCK)

            at = Contexts(ids, sizes, marks(words, common), width)
            trained = ~np.repeat(held_out, sizes)
            cells, customers = _counted(at.cells, trained)
            pairs, next_customers = _counted(at.pairs, trained[at.after_rarer])
            del ids, at, trained
            word, places = np.divmod(cells, KINDS * width)
            before, after = np.divmod(pairs, len(words))
            n_used, n_next = np.bincount(word, minlength=len(words)), np.bincount(before, minlength=len(words))
            firsts = np.unique(part, return_index=True)[1]
            for first, end in zip(firsts, [*firsts[1:], len(words)]):
                (a, b), (c, d) = (np.searchsorted(x, (first, end)) for x in (word, before))
                row = {
                    "block": block, "part": int(part[first]), "words": pack_words(words[first:end].to_pylist()),
                    "n_places": n_used[first:end], "places": places[a:b], "customers": customers[a:b],
                    "n_next": n_next[first:end], "next": shortened(hashes[after[c:d]]), "next_customers": next_customers[c:d],
                }
                yield _rows([row], BLOCK)

    return counted


def _joined(table: pa.Table, column: str, kind: type = np.int64) -> np.ndarray:
    """The values of a packed column, row after row."""
    return np.concatenate([np.zeros(0, kind), *(values for values, in _unpacked(table, column))])


def _joined_words(table: pa.Table) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.binary()), *(unpack_words(w.as_py()) for w in table["words"])])


def _merge_counts(width: int):
    """Add up the training counts of each word; every word gets an entry for each language it is used in."""
    n_places = KINDS * width

    def merged(table: pa.Table) -> pa.Table:
        coded = _joined_words(table).dictionary_encode()
        row = np.repeat(coded.indices.to_numpy(), _joined(table, "n_places"))
        places, customers = _joined(table, "places"), _joined(table, "customers")
        used = customers > 0
        cells = row[used].astype(np.int64) * n_places + places[used]
        keys = _counted(np.concatenate([cells, cells - cells % n_places % width]), np.False_)[0]
        totals = np.bincount(np.searchsorted(keys, cells), customers[used], len(keys)).astype(np.int64)
        number, row, sizes = np.unique(keys // n_places, return_inverse=True, return_counts=True)
        part = {
            "part": table["part"][0].as_py() if len(table) else 0, "words": pack_words(coded.dictionary.take(pa.array(number)).to_pylist()),
            "seen": np.bincount(row, totals, len(number)).astype(np.int64), "spelling": b"",
            "n_places": sizes, "places": keys % n_places, "customers": totals,
            # To begin with, the customers of a word share one table in each restaurant.
            "tables": np.ones(len(keys), np.int64), "chances": np.zeros(len(keys), np.float32),
            "root_tables": np.ones(len(number), np.int64), "root_chance": np.zeros(len(number)),
        }
        return pa.Table.from_batches([_rows([part], STATE)])

    return merged


def served_after(words: np.ndarray, lead: np.ndarray, following: np.ndarray, customers: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """How many words the restaurants of these words serve, how many customers each
    word after them has there, and the discount that this implies. `lead` is each
    one's place in `words`; blocks that have the same words have rows of their own,
    whose customers add up."""
    restaurant, at = np.unique(words, return_inverse=True)
    pair, same = np.unique(mix(words)[lead] + following, return_inverse=True)
    served, where = np.bincount(same, customers, len(pair)).astype(np.int64), np.zeros(len(pair), np.int64)
    where[same] = at[lead]
    once, twice = (served == 1).sum(), (served == 2).sum()
    discount = min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)
    return np.bincount(where[served > 0], minlength=len(restaurant))[at], served[same], discount


def _look_up(letters: LetterModel, unseen: np.ndarray, unknown: float, common: pa.Array, samples: int):
    """The probabilities of each block's words in the contexts in which it has them."""
    width = len(common) + 1

    def found(uses: pa.Table, state: pa.Table) -> pa.Table:
        learned = _joined_words(state)
        root_chance, counts = np.append(_joined(state, "root_chance") / samples, 0), np.append(_joined(state, "seen"), 0)
        places, n_places = _joined(state, "places"), _joined(state, "n_places")
        keys, chances = np.repeat(np.arange(len(learned)), n_places) * len(unseen) + places, _joined(state, "chances") / samples
        hashes, n_next = hash_words(_joined_words(uses).to_pylist()), _joined(uses, "n_next")
        following = np.concatenate([np.zeros(0, np.uint64), *(lengthened(x.astype(np.uint8)) for x, in _unpacked(uses, "next"))])
        lead = np.repeat(np.arange(len(hashes)), n_next)
        kinds, served, discount = served_after(hashes, lead, following, _joined(uses, "next_customers"))
        del hashes, following, lead
        ends = np.cumsum([(len(sizes), sizes.sum()) for sizes, in _unpacked(uses, "n_next")], axis=0).reshape(-1, 2)
        kinds, served = np.split(kinds, ends[:-1, 0]), np.split(served, ends[:-1, 1])
        rows = []
        for k, (sizes, wanted) in enumerate(_unpacked(uses, "n_places", "places")):
            words = unpack_words(uses["words"][k].as_py())
            known = pc.index_in(words, learned).fill_null(-1).to_numpy().astype(np.int64)
            root = root_chance[known]
            root[known < 0] = np.exp(letters.logs(words.filter(pa.array(known < 0)).to_pylist()).astype(float)) * unknown
            word = np.repeat(np.arange(len(words)), sizes)
            language, at = wanted - wanted % width, known[word] * len(unseen)
            above = find(keys, chances, at + language, unseen[language] * root[word])
            here = np.where(wanted == language, above, find(keys, chances, at + wanted, unseen[wanted] * above))
            row = {"block": uses["block"][k].as_py(), "part": uses["part"][k].as_py(), "seen": counts[known], "marks": marks(words, common)}
            rows.append(row | {"chances": rounded(here), "kinds": kinds[k], "served": served[k], "discount": np.full(1, discount)})
        return pa.Table.from_batches([_rows(rows, ANSWERS)])

    return found


def _score_block(n_tokens: int, n_words: int, width: int, n_parts: int):
    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        # In the order of the parts, answers are in that of the block's words and their contexts.
        answers = answers.sort_by("part")
        seen, marked, chances, kinds, served = (_joined(answers, c) for c in ("seen", "marks", "chances", "kinds", "served"))
        discounts = np.concatenate([np.zeros(0), *(np.full(len(x), d[0]) for x, d in _unpacked(answers, "seen", "discount"))])
        numbers = [np.arange(len(x)) * n_parts + part for (x,), part in zip(_unpacked(answers, "seen"), answers["part"].to_pylist())]
        numbers = np.concatenate([np.zeros(0, np.int64), *numbers])
        renumbered = np.zeros(numbers.max(initial=0) + 1, np.int64)
        renumbered[numbers] = np.arange(len(numbers))
        sizes, ids = _joined(texts, "sizes"), renumbered[_joined(texts, "ids")]
        at = Contexts(ids, sizes, marked, width)
        chance = chances[np.unique(at.cells, return_inverse=True)[1]].astype(float)
        pairs, pair = np.unique(at.pairs, return_inverse=True)
        before = pairs // max(len(marked), 1)
        discount, everyone = discounts[before], STRENGTH + seen[before]  # a word follows each
        share, left = np.maximum(served - discount, 0) / everyone, (STRENGTH + discount * kinds[before]) / everyone
        chance[at.after_rarer] = share[pair] + left[pair] * chance[at.after_rarer]
        base = np.log10((seen + 1) / (n_tokens + n_words + 1))
        starts = np.cumsum(sizes) - sizes
        total = lambda values: np.add.reduceat(values, starts) if len(starts) else values
        columns = [
            texts["doc_id"].combine_chunks().flatten(), texts["held_out"].combine_chunks().flatten(), pa.array(sizes, pa.int64()),
            pa.array(total((seen[ids] > 0).astype(np.int64))), pa.array(total(base[ids])), pa.array(total(np.log10(np.maximum(chance, 1e-45)))),
        ]
        return pa.Table.from_arrays(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return scored


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this run has written and replaced."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def score_texts(docs: DataFrame, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """The log10 probability of every text under a model of the texts not held out.

    Returns for each row `doc_id, held_out, n_tokens` (the end included),
    `n_known` (those seen in training), `train_tokens, base_score` (add-one
    unigrams) and `score`. A null or empty text is its end alone. Rows without an
    id are trained on; repeated rows count each time.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "language-model")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    doc = F.col("doc_id").cast("long")
    held_out = F.crc32(doc.cast("string").cast("binary")) % folds == held_out_fold
    rows = docs.select(
        doc.alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    frequent = stored(rows.select("held_out", "text").mapInArrow(_frequent_words, "word binary, n long, others long"), "frequent")
    frequent = frequent.groupBy("word").agg(F.sum("n").alias("n"), F.sum("others").alias("others"))
    trained, others = frequent.where(F.octet_length("word") == 0).select("n", "others").first() or (0, 0)
    least = max(trained / COMMON, 2)
    leading = frequent.where((F.octet_length("word") > 0) & (F.col("n") >= least)).orderBy("word").collect()
    common = pa.array([bytes(r["word"]) for r in leading], pa.binary())
    width = len(common) + 1
    n_places = KINDS * width

    n_parts = 1 + (trained + others) // PART_TOKENS
    blocks = stored(rows.mapInArrow(_count_blocks(common, n_parts), BLOCK), "blocks")
    uses = blocks.where("part is not null")
    merged = uses.select("part", "words", "n_places", "places", "customers").groupBy("part")
    state = stored(merged.applyInArrow(_merge_counts(width), STATE), "state-0")

    # At most 256 * LETTER_ROWS rows, whatever the vocabulary.
    cells = state.select("words").mapInArrow(_letter_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    letters = LetterModel(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64))
    sizes = state.select("seen", "customers").mapInArrow(_sizes, ", ".join(f"{name} long" for name in SIZES))
    once, twice, pairs_once, pairs_twice, n_tokens, n_words = (x or 0 for x in sizes.agg(*map(F.sum, SIZES)).first())
    discounts = tuple(min(max(a / max(a + 2 * b, 1), 0.05), 0.95) for a, b in ((pairs_once, pairs_twice), (once, twice)))

    unseen, unknown = np.zeros(n_places), 0.0
    for turn in range(1, SWEEPS + 2):
        sums = state.select("places", "customers", "tables", "root_tables")
        sums = sums.mapInArrow(_totals(n_places), "place long, customers long, tables long")
        sums = sums.groupBy("place").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toPandas()
        customers, tables = np.zeros(n_places + 1), np.zeros(n_places + 1)
        customers[sums["place"]], tables[sums["place"]] = sums["customers"], sums["tables"]
        totals = Restaurants(customers[:-1], tables[:-1], tables[-1], width, discounts)
        if turn > BURN_IN:
            left, left_by_root = totals.unseen()
            unseen, unknown = unseen + left, unknown + left_by_root
        state = stored(state.mapInArrow(_sweep(totals, letters, turn), STATE), f"state-{turn}")
        _remove(spark, f"{path}/state-{turn - 1}")
    samples = SWEEPS + 1 - BURN_IN

    uses = uses.select("block", "part", "words", "n_places", "places", "n_next", "next", "next_customers")
    known = state.select("part", "words", "seen", "n_places", "places", "chances", "root_chance")
    answers = _look_up(letters, unseen / samples, unknown / samples, common, samples)
    answers = uses.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(answers, ANSWERS)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    texts = blocks.where("part is null").select("block", "doc_id", "held_out", "sizes", "ids")
    score = _score_block(n_tokens, n_words, width, n_parts)
    result = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    return result.withColumn("train_tokens", F.lit(n_tokens).cast("long"))
