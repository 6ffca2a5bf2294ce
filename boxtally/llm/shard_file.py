"""The file format for token ids. A training loader can read any range of a shard without Spark.

A shard is little-endian and contains, in order: the ``pfor`` blocks of its documents' concatenated
ids, the block index, the document table, and a trailer with the block and document counts.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from boxtally.llm import pfor

DOCUMENT_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("null_id", "?"), ("n_tokens", "<u4")]
)

# Small enough for the working set to fit in the CPU cache.
_IDS_PER_PACK = 128 * pfor.BLOCK_SIZE

_MAGIC = b"PFORIDS1"
_TRAILER_FORMAT = "<qq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


class ShardWriter:
    """Appends documents to a stream, buffering only the metadata tables and one partial block."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self._stream = stream
        self._percentile = percentile
        self._index = [np.empty(0, pfor.INDEX_ENTRY_DTYPE)]
        self._documents = [np.empty(0, DOCUMENT_ENTRY_DTYPE)]
        self._waiting = np.empty(0, np.uint32)

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and the token count of each."""
        documents = np.empty(len(doc_ids), DOCUMENT_ENTRY_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["null_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = lengths
        self._documents.append(documents)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % pfor.BLOCK_SIZE]
        )
        self._write(full_blocks)

    def finish(self) -> np.ndarray:
        """Flush the last block, write the tables and trailer, and return the document table."""
        self._write(self._waiting)
        index = np.concatenate(self._index)
        documents = np.concatenate(self._documents)
        trailer = struct.pack(_TRAILER_FORMAT, len(index), len(documents), _MAGIC)
        self._stream.write(index.tobytes() + documents.tobytes() + trailer)
        return documents

    def _write(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), _IDS_PER_PACK):
            data, index = pfor.pack(
                token_ids[start : start + _IDS_PER_PACK], self._percentile
            )
            index["start"] += self._stream.tell()
            self._index.append(index)
            self._stream.write(data)


class ShardReader:
    """Provides a shard's ``documents`` table and random access to its token ids."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - _TRAILER_BYTES
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER_BYTES, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("This is not a complete shard of token ids.")
        n_blocks, n_documents, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        tables_size = (
            n_blocks * pfor.INDEX_ENTRY_DTYPE.itemsize
            + n_documents * DOCUMENT_ENTRY_DTYPE.itemsize
        )
        tables = file.read_at(tables_size, trailer_offset - tables_size)
        self._index = np.frombuffer(tables, pfor.INDEX_ENTRY_DTYPE, n_blocks)
        self.documents = np.frombuffer(
            tables, DOCUMENT_ENTRY_DTYPE, offset=self._index.nbytes
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if end <= start:
            return np.empty(0, np.uint32)
        index = self._index[start // pfor.BLOCK_SIZE : (end - 1) // pfor.BLOCK_SIZE + 1]
        data = self._file.read_at(
            int(pfor.block_sizes(index).sum()), int(index["start"][0])
        )
        return pfor.unpack(data, index)[start % pfor.BLOCK_SIZE :][: end - start]
