"""Resizing, augmentation and feature extraction for greyscale images."""

import numpy as np

INPUT_SIZE = 224
THUMBNAIL_SIZE = 32

_GRID_SIZE = 8
_N_ORIENTATIONS = 8
DESCRIPTOR_SIZE = _GRID_SIZE * _GRID_SIZE * _N_ORIENTATIONS


class SampledImage:
    """A bounded-memory image buffer that stores only brightness statistics and the pixels needed for resizing."""

    def __init__(self, shape: tuple[int, int]):
        self.shape = shape
        self.darkest = 255
        self.brightest = 0
        self._total = 0
        self._kept = [_sampled_pixel_indices(size) for size in shape]
        self._grey = np.empty([len(indices) for indices in self._kept], np.uint8)

    def __setitem__(self, place: tuple[slice, slice], pixels: np.ndarray) -> None:
        self.darkest, self.brightest = min(self.darkest, int(pixels.min())), max(
            self.brightest, int(pixels.max())
        )
        self._total += int(pixels.sum(dtype=np.int64))
        if pixels.shape == self.shape == self._grey.shape:
            self._grey[:] = pixels
            return
        (_, dst_rows, src_rows), (_, dst_columns, src_columns) = (
            np.intersect1d(
                indices,
                np.arange(*axis_slice.indices(size)),
                assume_unique=True,
                return_indices=True,
            )
            for indices, axis_slice, size in zip(self._kept, place, self.shape)
        )
        self._grey[np.ix_(dst_rows, dst_columns)] = pixels[
            np.ix_(src_rows, src_columns)
        ]

    @property
    def mean(self) -> float:
        """The mean pixel intensity of the full image."""
        return self._total / (self.shape[0] * self.shape[1])

    def as_input(self) -> np.ndarray:
        """Return the model input, equivalent to calling `preprocess_image` on the full image."""
        return _resize(self._grey, self.shape)


def preprocess_image(image: np.ndarray) -> np.ndarray:
    """Resize a greyscale image bilinearly to 224x224 and scale it to [0, 1]. Used for both training and inference."""
    return _resize(
        image[np.ix_(*map(_sampled_pixel_indices, image.shape))], image.shape
    )


def make_thumbnail(image: np.ndarray) -> np.ndarray:
    """Downsample a preprocessed image to a 32x32 uint8 thumbnail using average pooling."""
    pool_size = INPUT_SIZE // THUMBNAIL_SIZE
    pooling_matrix = (
        np.eye(THUMBNAIL_SIZE, dtype=np.float32).repeat(pool_size, axis=1) / pool_size
    )
    return np.rint(pooling_matrix @ image @ pooling_matrix.T * 255).astype(np.uint8)


def augment_images(
    images: np.ndarray, degrees: np.ndarray, zoom: np.ndarray, brightness: np.ndarray
) -> np.ndarray:
    """Rotate and zoom each square [0, 1] image about its centre, replicating edge pixels, and scale its brightness."""
    n_images, size, _ = images.shape
    angle, zoom, brightness = (
        np.float32(value).reshape(-1, 1, 1)
        for value in (np.radians(degrees), zoom, brightness)
    )
    centre = (size - 1) / 2
    x = np.arange(size, dtype=np.float32) - centre
    y = x[:, None]
    cos = np.cos(angle) / zoom
    sin = np.sin(angle) / zoom
    row, weight_y = _interpolation_indices_and_weights(cos * y + centre + sin * x, size)
    column, weight_x = _interpolation_indices_and_weights(
        cos * x + centre - sin * y, size
    )

    flat = images.ravel()
    top_left = (np.arange(n_images).reshape(-1, 1, 1) * size + row) * size + column
    upper = flat[top_left] * (1 - weight_x) + flat[1:][top_left] * weight_x
    lower = (
        flat[size:][top_left] * (1 - weight_x) + flat[size + 1 :][top_left] * weight_x
    )
    return np.clip((upper * (1 - weight_y) + lower * weight_y) * brightness, 0, 1)


def describe(thumbnails: np.ndarray) -> np.ndarray:
    """Compute contrast-normalized histograms of oriented gradients (HOG) on an 8x8 grid, one row per thumbnail."""
    n_images, size, _ = thumbnails.shape
    grad_y, grad_x = np.gradient(thumbnails, axis=(1, 2))
    magnitude = np.sqrt(grad_y * grad_y + grad_x * grad_x)
    orientation = np.arctan2(grad_y, grad_x) * np.float32(_N_ORIENTATIONS / (2 * np.pi))
    lower_bin = np.floor(orientation)

    # Split each pixel's gradient magnitude linearly between the two nearest orientation bins.
    grid_index = np.arange(size) * _GRID_SIZE // size
    cell_index = (
        np.arange(n_images).reshape(-1, 1, 1) * _GRID_SIZE + grid_index[:, None]
    ) * _GRID_SIZE + grid_index
    bins = (
        cell_index * _N_ORIENTATIONS
        + (lower_bin.astype(np.int8) & (_N_ORIENTATIONS - 1))
    ).ravel()
    total_votes, next_bin_votes = (
        np.bincount(bins, weight.ravel(), n_images * DESCRIPTOR_SIZE).reshape(
            -1, _N_ORIENTATIONS
        )
        for weight in (magnitude, magnitude * (orientation - lower_bin))
    )
    histogram = (
        total_votes - next_bin_votes + np.roll(next_bin_votes, 1, axis=1)
    ).reshape(n_images, DESCRIPTOR_SIZE)
    contrast = (
        thumbnails.reshape(n_images, size * size).std(axis=1, keepdims=True) + 1e-3
    )
    return (np.sqrt(histogram / contrast) * _GRID_SIZE / size).astype(np.float32)


def _resize(sampled_pixels: np.ndarray, source_shape: tuple[int, int]) -> np.ndarray:
    return _interpolation_matrix(source_shape[0]) @ (
        sampled_pixels / np.float32(255) @ _interpolation_matrix(source_shape[1]).T
    )


def _resize_coordinates(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _interpolation_indices_and_weights(
        (np.arange(INPUT_SIZE) + 0.5) * (size / INPUT_SIZE) - 0.5, size
    )


def _sampled_pixel_indices(size: int) -> np.ndarray:
    """Return the two source indices around each of an axis's 224 output centres, or all indices if `size` <= 448."""
    return (
        np.arange(size)
        if size <= 2 * INPUT_SIZE
        else np.add.outer(_resize_coordinates(size)[0], [0, 1]).ravel()
    )


def _interpolation_matrix(size: int) -> np.ndarray:
    """Build the matrix that interpolates an axis's sampled pixels at 224 output centres, replicating edge pixels."""
    output_indices, sampled_indices, (lower, upper_weight) = (
        np.arange(INPUT_SIZE),
        _sampled_pixel_indices(size),
        _resize_coordinates(size),
    )
    weights = np.zeros((INPUT_SIZE, len(sampled_indices)), np.float32)
    lower = np.searchsorted(sampled_indices, lower)
    weights[output_indices, lower], weights[output_indices, lower + 1] = (
        1 - upper_weight,
        upper_weight,
    )
    return weights


def _interpolation_indices_and_weights(
    coordinates: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each coordinate's lower neighbour index and upper neighbour weight along an axis of `size` pixels."""
    clipped = np.clip(coordinates, 0, size - 1)
    lower = np.minimum(np.floor(clipped), size - 2)
    return lower.astype(np.intp), clipped - lower
