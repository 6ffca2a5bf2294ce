"""Encode texts to SentencePiece token ids and decode them back.

The sentencepiece library loads the model and normalises the text. Segmentation uses the streaming
Viterbi search in ``viterbi.Segmenter``.
"""

import re
from array import array
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size

from boxtally.llm.batches import map_texts, lengths_to_offsets, cache_per_worker
from boxtally.llm.viterbi import BoundedCache, Segmenter

# SentencePiece's placeholders for a space and, in decoded text, for an unknown id.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

# Matches the word boundaries that ``_is_word_start`` detects.
_WORD_END = re.compile(r"[^▁]▁|[a-z][.,]|.\n|\n.", re.DOTALL)
_WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64
_ROWS_PER_BATCH = 256


class SentencePieceCodec:
    """Encoder and decoder for a unigram or BPE SentencePiece model, for use on executors."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        piece_ids, byte_ids, surfaces = {}, {}, []
        for id_ in range(processor.get_piece_size()):
            piece = processor.id_to_piece(id_)
            if processor.is_byte(id_):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids[surfaces[-1][0]] = id_
            elif processor.is_control(id_) or processor.is_unknown(id_):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(id_) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                piece_ids[piece] = id_
        self._surfaces = pa.array(surfaces)
        self._lead = " " if processor.normalize("a").startswith(SPACE_MARKER) else ""
        scores = {piece: processor.get_score(id_) for piece, id_ in piece_ids.items()}
        segmenter = Segmenter(scores, merging=_is_bpe_model(processor))
        self._search = partial(
            _encode_word_to_bytes, segmenter, piece_ids, byte_ids, processor.unk_id()
        )
        # If no piece crosses a word boundary, words can be segmented independently and cached.
        self._words_stand_alone = not any(map(_WORD_END.search, piece_ids))
        self._words = BoundedCache(self._search, _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = [
            self._model.normalize(t).replace(SPACE_MARKER, " ").encode()
            for t in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = lengths_to_offsets([*map(len, normalised)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_stand_alone:
            is_boundary[1:-1] = _is_word_start(data[:-1], data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded_words = [
            (
                self._words[word]
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._search(word)
            )
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed_ids = pa.array(encoded_words, pa.large_binary()).take(words.indices)
        id_offsets = (
            lengths_to_offsets(pc.binary_length(packed_ids).to_numpy())[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // 4
        )
        return pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(packed_ids.buffers()[2], np.intc, id_offsets[-1])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unk_id(),
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids)), b""
        )
        texts = (raw.decode(errors="replace") for raw in joined.to_pylist())
        return pa.array([text.removeprefix(self._lead) for text in texts], pa.string())


def _is_word_start(prev_byte: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Flag word starts: at spaces, around newlines, and at "." or "," after a lowercase letter."""
    at_space = (byte == ord(" ")) & (prev_byte != ord(" "))
    at_punctuation = (
        ((byte == ord(".")) | (byte == ord(",")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    return at_space | at_punctuation | (byte == ord("\n")) | (prev_byte == ord("\n"))


def _encode_word_to_bytes(
    segmenter: Segmenter,
    piece_ids: Mapping[str, int],
    byte_ids: Mapping[int, int],
    unknown_id: int,
    word: bytes,
) -> bytes:
    ids = array("i")
    for piece in segmenter.segment(word.decode().replace(" ", SPACE_MARKER)):
        if piece in piece_ids:
            ids.append(piece_ids[piece])
        elif byte_ids:
            ids.extend(map(byte_ids.get, piece.encode()))
        elif unknown_id not in ids[-1:]:
            ids.append(unknown_id)
    return ids.tobytes()


def _is_bpe_model(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect BPE by its lack of n-best encoding, as the library does not expose the model type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenise the full ``text``, adding ``ids``, ``n_tokens`` and ``round_trip``, with no shuffle.

    ``model_file`` is read on the driver. ``round_trip`` is true if decoding the ids reproduces the
    text. It is false when normalisation changes the text, or when the text contains U+2581, which
    SentencePiece treats as a space. Unknown characters use byte fallback if the model supports it.
    User-defined symbols are treated as ordinary pieces.

    A null or empty text has no ids. All rows and other columns are preserved, including duplicates
    and nulls, but the three output columns overwrite existing columns with the same names.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, SentencePieceCodec, Path(model_file).read_bytes()
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        round_trip = pc.equal(get_codec().decode(ids), texts)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    result = map_texts(encode, "ids array<int>, round_trip boolean")
    ids = result["ids"]
    return docs.withColumns(
        {
            "ids": ids,
            "n_tokens": size(ids).cast("long"),
            "round_trip": result["round_trip"],
        }
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` column into ``text``, preserving all rows and other columns.

    A null or empty list decodes to an empty string. Control ids are dropped, null and unknown ids
    become " ⁇ ", and invalid UTF-8 bytes become U+FFFD.
    """
    get_codec = cache_per_worker(
        df.sparkSession, SentencePieceCodec, Path(model_file).read_bytes()
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield get_codec().decode(batch.slice(start, _ROWS_PER_BATCH))

    return df.withColumn("text", decode("ids"))
