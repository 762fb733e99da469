"""Tests for PNG decoding and image processing. All images, including the corrupt ones, are synthetic."""

import struct
import tracemalloc
import zlib

import numpy as np
import pytest

from tests.support import encode_png_chunk, encode_png
from wardflow.imaging.pixels import (
    SampledImage,
    describe,
    preprocess_image,
    make_thumbnail,
    augment_images,
)
from wardflow.imaging.png import SIGNATURE, decode_grey

ALL_PNG_FILTERS = (4, 3, 2, 1, 0)


def make_noise_image(*shape, levels=256, seed=0):
    return np.random.default_rng(seed).integers(0, levels, shape)


def to_greyscale(colours):
    return np.floor(colours[..., :3] @ [299, 587, 114] / 1000 + 0.5)


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("depth", [8, 16])
@pytest.mark.parametrize("channels", [1, 2, 3, 4])
def test_mixed_batch_round_trip(channels, depth, interlaced):
    shapes = [(1, 1), (1, 9), (9, 1), (13, 7), (13, 7), (13, 7), (5, 18)]
    images = [
        make_noise_image(*shape, channels, levels=2**depth, seed=seed)
        for seed, shape in enumerate(shapes)
    ]
    files = [
        encode_png(image, ALL_PNG_FILTERS[i % 5 :], depth, interlaced=interlaced)
        for i, image in enumerate(images)
    ]
    for image, decoded in zip(images, decode_grey(files), strict=True):
        image_8bit = image >> (depth - 8)
        assert np.array_equal(
            decoded, to_greyscale(image_8bit) if channels > 2 else image_8bit[..., 0]
        )


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("depth", [1, 2, 4, 8])
def test_bit_packed_and_palette_images_round_trip(depth, interlaced):
    samples = make_noise_image(11, 13, levels=2**depth)
    palette = make_noise_image(2**depth, 3)
    files = [
        encode_png(samples, ALL_PNG_FILTERS, depth, colours, interlaced)
        for colours in (None, palette)
    ]
    grey, paletted = decode_grey(files)
    assert np.array_equal(grey, samples * 255 // (2**depth - 1))
    assert np.array_equal(paletted, to_greyscale(palette[samples]))


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("shape, depth", [((37, 33), 8), ((500, 9), 8), ((21, 460), 2)])
def test_strip_decoding_and_sampling_match_full_image(shape, depth, interlaced):
    samples = make_noise_image(*shape, levels=2**depth)
    grey = samples * 255 // (2**depth - 1)
    files = [encode_png(samples, ALL_PNG_FILTERS, depth, interlaced=interlaced)] * 2
    assert all(
        np.array_equal(decoded, grey) for decoded in decode_grey(files, strip_bytes=200)
    )
    sampled, _ = decode_grey(files, SampledImage, strip_bytes=200)
    assert np.array_equal(sampled.as_input(), preprocess_image(grey.astype(np.uint8)))
    assert (sampled.darkest, sampled.brightest, sampled.mean) == (
        grey.min(),
        grey.max(),
        grey.mean(),
    )


@pytest.mark.parametrize(
    "height, width, n_files", [(16_385, 16_384, 1), (2_048, 2_048, 64)]
)
def test_large_images_decode_within_128_megabytes(height, width, n_files):
    def make_uniform_png(last_row):
        compressor = zlib.compressobj(1)
        row = b"\0" + b"\x33" * width
        data = b"".join(compressor.compress(row) for _ in range(height - 1))
        data += compressor.compress(last_row or row) + compressor.flush()
        header = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
        return (
            SIGNATURE
            + encode_png_chunk(b"IHDR", header)
            + encode_png_chunk(b"IDAT", data)
            + encode_png_chunk(b"IEND", b"")
        )

    files = [
        make_uniform_png(b"\4" + bytes(width) if i < 2 else None)
        for i in range(n_files)
    ]
    tracemalloc.start()
    try:
        decoded = decode_grey(files, SampledImage)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [(image.shape, image.mean) for image in decoded] == [
        ((height, width), 0x33)
    ] * n_files
    assert peak_bytes < 128 * 1024**2


def test_truncated_or_corrupted_files_decode_to_none():
    png = encode_png(make_noise_image(4, 4), ALL_PNG_FILTERS)
    truncated = [png[:end] for end in range(len(png))]
    corrupted = [
        png[:offset] + bytes([png[offset] ^ 1]) + png[offset + 1 :]
        for offset in range(len(png))
    ]
    *invalid_images, valid_image = decode_grey([None, *truncated, *corrupted, png])
    assert all(image is None for image in invalid_images) and valid_image is not None


def test_malformed_files_with_valid_checksums_decode_to_none():
    def make_png(width, height, data):
        header = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
        return (
            SIGNATURE
            + encode_png_chunk(b"IHDR", header)
            + encode_png_chunk(b"IDAT", data)
            + encode_png_chunk(b"IEND", b"")
        )

    idat_2x2 = zlib.compress(bytes(6))
    files = [
        make_png(2, 3, idat_2x2),
        make_png(0, 2, idat_2x2),
        make_png(2**31, 2**31, idat_2x2),
        make_png(2, 2, idat_2x2[:-4]),
        make_png(2, 2, b"not deflated"),
        encode_png(make_noise_image(2, 2), filters=(5,)),
        encode_png(np.full((2, 2), 7), palette=make_noise_image(4, 3)),
    ]
    assert decode_grey(files) == [None] * len(files)
    assert decode_grey([make_png(2, 2, idat_2x2)])[0].shape == (2, 2)


@pytest.mark.parametrize("shape", [(32, 32), (36, 299), (224, 224), (500, 40)])
def test_resize_matches_bilinear_interpolation_at_pixel_centres(shape):
    def resize_1d(line):
        return np.interp(
            (np.arange(224) + 0.5) * len(line) / 224, np.arange(len(line)) + 0.5, line
        )

    grey = make_noise_image(*shape).astype(np.uint8)
    expected = (
        np.apply_along_axis(resize_1d, 0, np.apply_along_axis(resize_1d, 1, grey)) / 255
    )
    assert np.allclose(preprocess_image(grey), expected, atol=1e-5)
    assert np.allclose(
        make_thumbnail(preprocess_image(grey)),
        expected.reshape(32, 7, 32, 7).mean(axis=(1, 3)) * 255,
        atol=0.51,
    )


def test_augmentation_applies_centred_rotation_zoom_and_brightness():
    ramp = np.tile(np.linspace(0, 1, 9, dtype=np.float32), (9, 1))
    unchanged, rotated, zoomed, brightened = augment_images(
        np.stack([ramp] * 4), [0, 90, 0, 0], [1, 1, 2, 1], [1, 1, 1, 1.1]
    )
    assert np.allclose(unchanged, ramp)
    assert np.allclose(rotated, np.rot90(ramp), atol=1e-6)
    assert np.allclose(zoomed, 0.25 + ramp / 2)
    assert np.allclose(brightened, np.minimum(ramp * 1.1, 1))


def test_descriptor_is_invariant_to_exposure_and_batch_composition():
    batch = (make_noise_image(5, 32, 32) / 255).astype(np.float32)
    assert np.allclose(describe(batch * 0.5 + 0.1), describe(batch), atol=0.01)
    assert np.array_equal(describe(batch[3:4]), describe(batch)[3:4])
    assert not describe(np.zeros((1, 32, 32), np.float32)).any()
