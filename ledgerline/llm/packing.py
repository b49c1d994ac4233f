"""Packs documents into token sequences of one length, with related documents side by side.

Related documents can lie anywhere in the corpus. So once all texts are tokens, the documents are sorted by
the rarest tokens that they share with others, and each task packs a part of that order, one shard of about
``SHARD_TOKENS`` tokens after the other. A shard has an inverted index of all tokens that its documents share,
with BM25 weights. A window starts with a seed document. The index returns the seed's nearest documents that
are still unused, and these fill the window. A document that does not fit is cut, and its rest starts the
next window, so only the last sequence of a task can be short.

A null text counts as empty: its only token is the end token. Repeated ids and texts are packed like any
others, and ties between neighbours go to the earlier document. Other columns are ignored.
"""

import os
import re
import string
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import blocks, documents, stored

WINDOW = 2048
SHARD_TOKENS = 2_000_000
END_ID = 1
VOCABULARY_FILE = "word_bpe_49k.json"
#: Rarest shared tokens of a document that say where it is sorted.
SORT_TOKENS = 3
#: New words that the tokenizer gets as one text.
JOINED_WORDS = 200
#: Marks that end a word's last token; an apostrophe can begin one with letters.
MARKS = string.punctuation.replace("'", "")
#: Bytes of text whose words are looked up together.
ENCODED_BYTES = 4_000_000
#: Words whose tokens a Python worker remembers.
MOST_WORDS = 1_200_000
#: Parts of 1 in which a token's weight is counted.
WEIGHT_UNITS = 1 << 28
#: A token is common if more than one in so many documents of a shard hold it.
COMMON_SHARE = 8
#: Documents of a shard whose common tokens are compared for all pairs at once.
MOST_PAIRED = 2500

PIECES = (
    "doc_id {doc_id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class WordTokenizer:
    """Encodes texts word by word and remembers the words.

    White space is never part of a token of these vocabularies, so the tokens of a text are those of its
    words. The tokenizer lowers letters and starts a new token at a punctuation mark that follows a letter,
    so ``Word...`` is ``word`` and then ``...``. A text that spells out a special token goes to the tokenizer
    as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        special = [re.escape(token.content.lower()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(special) or r"\z\A."
        vocabulary = self.tokenizer.get_vocab()
        self.ending = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ending[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.stored_type = np.dtype(np.uint16 if len(self.ending) <= 1 << 16 else np.uint32)

    def _learn(self, words: set[str]) -> None:
        """Encode new words. Plain words go together in texts, where each ends with an ending token."""
        plain = [w for w in words if w.isalpha()]
        joined = [" ".join(plain[i : i + JOINED_WORDS]) for i in range(0, len(plain), JOINED_WORDS)]
        ids = np.concatenate([np.zeros(0, self.stored_type), *self._encode(joined)])
        ends = np.flatnonzero(self.ending[ids]) + 1
        if len(ends) == len(plain):
            raw, cuts = ids.tobytes(), [0, *(ids.itemsize * ends).tolist()]
            self.words.update((w, raw[a:b]) for w, a, b in zip(plain, cuts, cuts[1:], strict=False))
            words = words.difference(plain)
        rest = list(words)
        self.words.update((w, x.tobytes()) for w, x in zip(rest, self._encode(rest), strict=True))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.stored_type) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array, most_words: int = MOST_WORDS) -> pa.Array:
        """The tokens of each text, as little-endian integers of ``stored_type``."""
        if len(self.words) > most_words:
            self.words.clear()
        lowered = pc.ascii_lower(texts)
        docs = pc.ascii_split_whitespace(lowered)
        found = docs.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        tokens = list(map(self.words.get, words))
        new = {w for w, known in zip(words, tokens, strict=True) if known is None}
        if new:
            marked = {w: len(w.rstrip(MARKS)) for w in new if w[-1:] in MARKS}
            marked = {w: end for w, end in marked.items() if normalize("NFC", w[end - 1 : end]).lower().isalpha()}
            parts = {part for w, end in marked.items() for part in (w[:end], w[end:])}
            self._learn(new.difference(marked).union(parts).difference(self.words))
            self.words.update({w: self.words[w[:end]] + self.words[w[end:]] for w, end in marked.items()})
            tokens = [self.words[w] if known is None else known for w, known in zip(words, tokens, strict=True)]
        sizes, word = np.fromiter(map(len, tokens), np.int64, len(tokens)) // self.stored_type.itemsize, found.indices.to_numpy()
        ends, starts, lengths = np.cumsum(sizes[word]), np.cumsum(sizes) - sizes, sizes[word]
        at = np.arange(lengths.sum()) + np.repeat(starts[word] - ends + lengths, lengths)
        ids = np.frombuffer(b"".join(tokens), self.stored_type)[at]
        bounds = np.concatenate([[0], ends])[docs.offsets.to_numpy() - docs.offsets[0].as_py()] * self.stored_type.itemsize
        encoded = pa.Array.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        special = pc.match_substring_regex(lowered, self.special)
        if pc.any(special).as_py():
            whole = [x.tobytes() for x in self._encode(texts.filter(special).to_pylist())]
            encoded = pc.replace_with_mask(encoded, special, pa.array(whole, pa.large_binary()))
        return encoded.cast(pa.binary())


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and Python worker, so that later tasks know its words."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


class LexicalIndex:
    """BM25 over a shard's documents, by every token that at least two of them share. End tokens do not count.

    Weights are whole numbers, so that a score does not depend on the order in which they are added. The common
    tokens are compared for all pairs of documents at once, unless a shard has too many documents for that.
    """

    def __init__(self, docs: list[np.ndarray]):
        self.count = len(docs)
        lengths = np.array([len(x) - 1 for x in docs])
        tokens = np.concatenate([x[:-1] for x in docs]).astype(np.int64)
        key, times = np.unique((tokens << 32) | np.repeat(np.arange(self.count), lengths), return_counts=True)
        held_by = np.bincount(key >> 32)
        shared = held_by[key >> 32] > 1
        key, times = key[shared], times[shared]
        doc, token = key & 0xFFFFFFFF, key >> 32
        rarity = np.log1p((self.count - held_by + 0.5) / (held_by + 0.5))
        weight = rarity[token] * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * lengths[doc] / max(lengths.mean(), 1)))
        weight = np.ceil(weight * WEIGHT_UNITS)

        self.common = None
        if self.count <= MOST_PAIRED:
            often = held_by[token] * COMMON_SHARE > self.count
            row = np.unique(token[often], return_inverse=True)[1]
            weights = np.zeros((row.max(initial=-1) + 1, self.count))
            weights[row, doc[often]] = weight[often]
            self.common = (weights > 0).T.astype(float) @ weights
            doc, token, weight = doc[~often], token[~often], weight[~often]
        self.doc, self.weight = doc, weight
        ends = np.cumsum(np.bincount(token, minlength=1))
        by_doc = token[np.argsort(doc.astype(np.min_scalar_type(self.count)), kind="stable")]
        self.first, self.last = np.concatenate([[0], ends])[by_doc], ends[by_doc]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=self.count))])

    def scores(self, seed: int) -> np.ndarray:
        """How near every document is to the seed; 0 without a shared token."""
        own = slice(self.bounds[seed], self.bounds[seed + 1])
        spans = list(map(slice, self.first[own].tolist(), self.last[own].tolist()))
        found = np.zeros(self.count) if self.common is None else self.common[seed]
        if not spans:
            return found
        return found + np.bincount(np.concatenate([self.doc[x] for x in spans]), np.concatenate([self.weight[x] for x in spans]), self.count)


def nearest(scores: np.ndarray, most: int) -> list[int]:
    """The documents with the highest scores above 0, nearest first; ``most`` of them and any that tie with the last."""
    found = np.flatnonzero(scores)
    if len(found) > most:
        found = found[scores[found] >= np.partition(scores[found], -most)[-most]]
    return found[np.argsort(-scores[found], kind="stable")].tolist()


def related_order(docs: list[np.ndarray], room: int, window: int = WINDOW) -> list[int]:
    """All documents of a shard in the order in which they fill windows; the first has ``room`` left."""
    index, unused, order = LexicalIndex(docs), np.ones(len(docs), bool), []
    most = 32 + 2 * window * len(docs) // sum(map(len, docs))
    for seed in range(len(docs)):
        if not unused[seed]:
            continue
        scores: np.ndarray | None = None
        near: list[int] = []
        following = seed
        while True:
            unused[following] = False
            order.append(following)
            size = len(docs[following])
            if size >= room:
                seed, scores, near = following, None, []
            room = (room - size - 1) % window + 1
            while near and not unused[near[-1]]:
                near.pop()
            if not near:
                scores = index.scores(seed) if scores is None else scores
                near = nearest(scores * unused, most)[::-1]
            if not near:
                break
            following = near.pop()
    return order


def lowest(ranks: np.ndarray, lengths: np.ndarray, none: int) -> np.ndarray:
    """The ``SORT_TOKENS`` lowest different ranks of each run, in order; ``none`` where it has fewer. Changes ``ranks``."""
    found, full = np.full((len(lengths), SORT_TOKENS), none, np.int32), lengths > 0
    starts = (np.cumsum(lengths) - lengths)[full]
    for k in range(SORT_TOKENS if len(starts) else 0):
        found[full, k] = np.minimum.reduceat(ranks, starts)
        ranks[ranks == np.repeat(found[:, k], lengths)] = none
    return found


def by_rare_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Sort documents over all tasks by the rarest tokens that at least two of them hold.

    Their place in the table comes last, so that any number of like documents can be dealt to several tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(tokenizer_file)
        held_by = np.zeros(len(words.ending), np.int64)
        for batch in batches:
            for ids in batch["ids"].to_pylist():
                held_by[np.frombuffer(ids, words.stored_type)] += 1  # a repeated index counts once
        token = np.flatnonzero(held_by)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(held_by[token])], ["token", "held_by"])

    counts = encoded.select("ids").mapInArrow(count, "token long, held_by long").groupBy("token").agg(F.sum("held_by").alias("held_by"))
    table = counts.where("held_by > 1").orderBy("held_by", F.xxhash64("token")).toArrow()
    rank = np.full(table["token"].to_numpy().max(initial=0) + 2, table.num_rows, np.int32)  # the last one is for all higher tokens
    rank[table["token"].to_numpy()] = np.arange(table.num_rows)
    held = encoded.sparkSession.sparkContext.broadcast((rank, table.num_rows))

    @F.arrow_udf("array<int>")
    def rarest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (rank, none), stored_type = held.value, tokenizer(tokenizer_file).stored_type
        for batch in batches:
            encoded = batch.to_pylist()
            least = [np.zeros((0, SORT_TOKENS), np.int32)]
            for part in blocks(map(len, encoded)):
                lengths = np.fromiter(map(len, encoded[part]), np.int64) // stored_type.itemsize
                ranks = rank.take(np.frombuffer(b"".join(encoded[part]), stored_type), mode="clip")
                least.append(lowest(ranks, lengths, none))
            found = np.concatenate(least)
            ends = np.concatenate([[0], np.cumsum((found < none).sum(1))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[found < none]))

    order = ["rarest", "place"]
    placed = encoded.withColumns({"rarest": rarest("ids"), "place": F.monotonically_increasing_id()})
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, window: int = WINDOW, most_words: int = MOST_WORDS
) -> DataFrame:
    """Cut and place the tokens of all documents; one row for each piece.

    ``ids`` has the piece's tokens as little-endian 32-bit integers, ``start`` counts the document's
    tokens before it, and ``sequence_id`` and ``offset`` say where it lies. ``doc_tokens`` is the length
    of the whole document with its end token. ``most_words`` trades a worker's memory for time.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(tokenizer_file)
        for batch in batches:
            texts = batch["text"].fill_null("")
            for part in blocks(pc.binary_length(texts).to_pylist(), ENCODED_BYTES):
                start, size = part.start, part.stop - part.start
                ids = words.encode(texts.slice(start, size), most_words)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, size), ids], ["doc_id", "ids"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored_type, end = tokenizer(tokenizer_file).stored_type, np.array([end_id], np.uint32)
        sequence, used = TaskContext.get().partitionId() << 33, 0

        def placed(ids: list, docs: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence, used
            rows = []
            for d in related_order(docs, window - used, window):
                size, start = len(docs[d]), 0
                while start < size:
                    length = min(size - start, window - used)
                    rows.append((d, start, length, docs[d][start : start + length].tobytes(), size, sequence, used))
                    start, used = start + length, used + length
                    if used == window:
                        sequence, used = sequence + 1, 0
            columns = list(zip(*rows, strict=True))
            ids = pa.concat_arrays(ids).take(pa.array(columns[0]))
            return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns[1:])], names)

        ids, shard, total = [], [], 0
        for batch in batches:
            encoded = batch["ids"].to_pylist()
            for part in blocks(map(len, encoded)):
                new = [np.concatenate([np.frombuffer(x, stored_type), end]) for x in encoded[part]]
                ids.append(batch["doc_id"][part.start : part.stop])
                shard += new
                total += sum(map(len, new))
                if total >= SHARD_TOKENS:
                    yield placed(ids, shard)
                    ids, shard, total = [], [], 0
        if shard:
            yield placed(ids, shard)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = stored(docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary"), "tokens")
    return by_rare_tokens(encoded, tokenizer_file).mapInArrow(place, PIECES.format(doc_id=kind))


def vocabulary(folder: str | None = None) -> str:
    """The tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents; each piece has a checksum of its tokens."""
    pieces = pack(documents(spark, data_dir), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
