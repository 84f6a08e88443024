from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from basketline.llm.planes import PlaneCodec
from basketline.llm.token_store import (
    read_chunk_index,
    read_documents,
    read_token_range,
    write_tokens,
)
from tests.llm.corpus import with_conflicting_columns

CHUNK_SIZE = 64


def make_token_stream(
    doc_lengths: dict[int | None, int], vocab_size: int
) -> list[tuple[int | None, np.ndarray]]:
    rng = np.random.default_rng(0)
    return [
        (doc_id, rng.integers(0, vocab_size, length))
        for doc_id, length in doc_lengths.items()
    ]


def write(spark, path, stream, id_bytes=2, **options):
    rows = [
        (doc_id, ids.astype(f"<u{id_bytes}").tobytes() if len(ids) else None)
        for doc_id, ids in reversed(stream)
    ]
    encoded_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, ids binary"), "part", "key"
    )
    write_tokens(encoded_df, str(path), id_bytes, chunk_tokens=CHUNK_SIZE, **options)


@given(
    st.lists(st.integers(0, 2**64 - 1)),
    st.sampled_from([1, 2, 4, 8]),
    st.sampled_from([1, 8]),
)
def test_plane_codec_round_trip(numbers, width, plane_bits):
    values = np.array(numbers, np.uint64).astype(f"<u{width}")
    codec = PlaneCodec(plane_bits)
    assert len(codec.split(values)) == 8 * width // plane_bits
    unpacked_full, unpacked_strided = codec.unpack(codec.pack(values, values[::2]))
    assert (unpacked_full.tolist(), unpacked_strided.tolist()) == (
        values.tolist(),
        values[::2].tolist(),
    )


def test_unused_high_bit_planes_compress_to_few_bytes():
    planes = PlaneCodec(1).split(
        np.random.default_rng(0).integers(0, 1024, 80_000).astype(np.uint32)
    )
    assert all(len(plane) > 9900 for plane in planes[:10]) and all(
        len(plane) < 40 for plane in planes[10:]
    )


@pytest.mark.parametrize(("id_bytes", "plane_bits"), [(2, 8), (4, 1)])
def test_documents_round_trip_in_id_order(spark, tmp_path, id_bytes, plane_bits):
    doc_lengths = {-9: 0, -4: CHUNK_SIZE, 0: 0, 3: 1, 8: 50 * CHUNK_SIZE + 7}
    doc_lengths |= {100 + n: 3 * n for n in range(40)} | {
        2**62: CHUNK_SIZE - 1,
        None: 5,
    }
    stream = make_token_stream(doc_lengths, 256**id_bytes)
    stream.insert(4, stream[3])
    store_path = tmp_path / "a store"
    write(spark, store_path, stream, id_bytes, plane_bits=plane_bits)

    actual = sorted(
        read_documents(spark, str(store_path)).collect(),
        key=lambda row: (row.start, row.n_tokens),
    )
    offsets = np.cumsum([0, *(len(ids) for _, ids in stream)])
    assert actual == [
        (doc_id, offset, len(ids), ids.astype("<u4").tobytes())
        for (doc_id, ids), offset in zip(stream, offsets)
    ]
    index = read_chunk_index(spark, str(store_path)).collect()
    assert (
        sum(chunk.n_tokens < CHUNK_SIZE for chunk in index)
        <= len({chunk.part for chunk in index})
        > 1
    )
    assert sum(sum(chunk.plane_sizes) for chunk in index) == sum(
        file.stat().st_size for file in store_path.glob("planes/*")
    )


def test_range_read_prunes_chunks_and_full_read_detects_corruption(spark, tmp_path):
    stream = make_token_stream(dict.fromkeys(range(30), 100), 50_000)
    write(spark, tmp_path, stream)
    first_file = min(tmp_path.glob("planes/*"))
    # Deliberately corrupt the start of the first chunk.
    first_file.write_bytes(
        first_file.read_bytes()[:20] + b"damage" + first_file.read_bytes()[26:]
    )

    segments = sorted(read_token_range(spark, str(tmp_path), 130, 2222).collect())
    assert segments[0].start == 130
    all_ids = np.concatenate([ids for _, ids in stream]).astype("<u4")
    assert b"".join(segment.ids for segment in segments) == all_ids[130:2222].tobytes()
    with pytest.raises(PythonException, match="Zstd"):
        read_documents(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write(spark, tmp_path, stream)
