"""Byte-pair encoding that reuses the tokens of passages seen before.

A rolling hash cuts texts into content-defined chunks, so a passage that many
documents share gives the same chunks in each.  A chunk's inside, from its
first to its last white space, is encoded once and remembered.  Around each
cut the text is encoded anew from white space to white space, where the tokens
of both sides are certain to agree with those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CUT_BITS = 9  # a cut every 512 characters on average
REMEMBERED = 20_000  # chunks remembered in each Python worker, at most
REMEMBERED_WORDS = 500_000  # words remembered there; later ones are encoded whenever they occur
ENCODED_AT_ONCE = 2 * 2**20  # bytes of text, on average
PROBE = "One, two's <three> 4.5! \n six"  # encoding it shows where a tokenizer splits
ENDINGS = ".,!?;:"


def cut_points(text: str) -> list[int]:
    """Positions chosen by a hash of the eight characters before them."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if len(codes) < 8:
        return []
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    fours = pairs[:-2] * np.uint32(0x85EBCA6B) + pairs[2:]
    eights = (fours[:-4] * np.uint32(0xC2B2AE35) + fours[4:]) * np.uint32(0x27D4EB2F)
    return (np.nonzero(eights >> np.uint32(32 - CUT_BITS) == 0)[0] + 8).tolist()


def pieces(text: str) -> Iterator[str]:
    """Split ``text`` at white space into chunk insides and the joins between them.

    Every piece but the first begins with a space or line feed, over which no
    token reaches.  A chunk without white space is part of its join.
    """
    done = 0
    start = 0
    for cut in [*cut_points(text), len(text)]:
        first = min((x for x in (text.find(" ", start, cut), text.find("\n", start, cut)) if x >= 0), default=-1)
        last = max(text.rfind(" ", start, cut), text.rfind("\n", start, cut))
        if 0 <= first < last:
            if done < first:
                yield text[done:first]
            yield text[first:last]
            done = last
        start = cut
    if done < len(text):
        yield text[done:]


class ChunkEncoder:
    """Encodes texts with the tokenizer file at ``path``, exactly as the
    tokenizer itself does on the whole text.

    The tokenizer must split texts at white space, which it drops, and before
    the sign that ends a word; one that doesn't is refused.  A new chunk is put
    together from its words, so it costs the tokenizer only words not seen yet.
    """

    def __init__(self, path: str | None = None, content: str | None = None):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(content) if content else Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = {i: token for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(self.tokens, default=0) + 1, bool)  # ids of tokens that end a word
        self.last[[i for i, token in self.tokens.items() if suffix and token.endswith(suffix)]] = True
        self.words: dict[str, bytes] = {"": b""}  # 32-bit ids
        self.chunks: dict[str, bytes] = {}
        if self.encode([PROBE])[0].tolist() != self._ids(PROBE):
            raise ValueError("the tokenizer does not split words at white space")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids, from one call.  Words of letters alone mostly have
        one token each that ends a word; otherwise, where a token starts tells its word."""
        text, ends = " ".join(words), []
        if text.replace(" ", "").isalpha():
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
            ends = np.nonzero(self.last[ids])[0] + 1
        if len(ends) != len(words):
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(encoding.ids, np.int32)
            starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            ends = np.searchsorted(starts, np.cumsum([len(word) + 1 for word in words]))
        data, ends = (ids.tobytes(), (4 * ends).tolist()) if words else (b"", [])
        return zip(words, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends)))

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words.  The sign that ends a word has tokens of its own."""
        ended = {word: word[:-1] for word in words if word[-1] in ENDINGS and word[-2:-1].isalnum()}
        parts = {ended.get(word, word) for word in words}.union(ENDINGS if ended else ())
        new = [part for part in parts if part not in self.words]
        self.words.update(self.encode_words([part for part in new if part.isalpha()]))
        self.words.update(self.encode_words([part for part in new if not part.isalpha()]))
        self.words.update((word, self.words[stem] + self.words[word[-1]]) for word, stem in ended.items())

    def encode_pieces(self, texts: list[str]) -> list[bytes]:
        """32-bit ids of each piece.  Each distinct word is looked up once, however often it occurs."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        full = len(self.words) > REMEMBERED_WORDS
        unseen = [word for word in words if word not in self.words]
        self.learn(unseen)
        ids = list(map(self.words.__getitem__, words))
        if full:  # what was seen first is mostly what is frequent, so that stays
            for word in unseen:
                del self.words[word]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        place = coded.indices.to_numpy()
        lengths = sizes[place]
        ends = np.cumsum(np.append(0, lengths))
        shift = (np.cumsum(sizes) - sizes)[place] - ends[:-1]
        tokens = np.frombuffer(b"".join(ids), np.int32)[np.arange(ends[-1]) + np.repeat(shift, lengths)].tobytes()
        bounds = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [tokens[start:end] for start, end in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.chunks) > REMEMBERED:
            self.chunks = {}
        cut = [list(pieces(text)) for text in texts]
        new = list({piece: None for split in cut for piece in split if piece not in self.chunks})
        self.chunks.update(zip(new, self.encode_pieces(new)))
        return [np.frombuffer(b"".join(map(self.chunks.__getitem__, split)), np.int32) for split in cut]

    def decode(self, ids: np.ndarray) -> str:
        if self.tokenizer.decoder is None:  # such a tokenizer puts a space between tokens
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(2)
def _encoder(content: str) -> ChunkEncoder:
    return ChunkEncoder(content=content)


def encode_documents(docs: DataFrame, tokenizer_path: str, decode: bool = True) -> DataFrame:
    """doc_id, token_ids and decoded (the text those ids stand for; null without
    ``decode``) of every row of ``docs`` (doc_id, text; other columns are
    ignored), in their order.  A null or empty text has no tokens and decodes
    to an empty text; an empty table gives an empty one.

    The tokenizer file is read once, here, and sent to the executors.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for whole in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(whole["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            starts = np.unique(size // ENCODED_AT_ONCE, return_index=True)[1].tolist()
            for start, end in zip(starts, [*starts[1:], whole.num_rows]):
                batch = whole.slice(start, end - start)
                ids = encoder.encode([text.as_py() or "" for text in batch["text"]])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array([encoder.decode(x) if decode else None for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], tokens, decoded], ["doc_id", "token_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, token_ids array<int>, decoded string"
    )


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text per document."""
    return encode_documents(docs, tokenizer_path).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of the whole documents table."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), word_bpe_path())
