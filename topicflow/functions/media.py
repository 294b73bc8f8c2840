"""Media columns: stored file names, base64 payloads and target image sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path part of a URL: drop scheme and authority, stop at the query or fragment.
_URL_PATH = r"^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)"

# Local folder the collector stores images in; archive img_url points there.
LOCAL_IMAGE_DIR = "./dataset/images"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_extension(url) -> Column:
    """Text after the last dot of the URL path's last segment (';params' cut).

    A segment without a dot is its own extension; a trailing slash gives ''.
    NULL URL gives NULL.
    """
    path = F.regexp_extract(_col(url), _URL_PATH, 1)
    segment = F.substring_index(F.substring_index(path, "/", -1), ";", 1)
    return F.when(_col(url).isNotNull(), F.substring_index(segment, ".", -1))


def media_filename(id_col, url) -> Column:
    """Stored file name of a post's image: `<id>.<extension of the URL path>`."""
    return F.concat(_col(id_col), F.lit("."), url_extension(url))


def local_image_path(filename) -> Column:
    """Archive img_url: the file under the collector's local image folder."""
    return F.concat(F.lit(LOCAL_IMAGE_DIR + "/"), _col(filename))


def path_basename(col) -> Column:
    """Last '/' segment of a path or URL."""
    return F.substring_index(_col(col), "/", -1)


def encode_payload(col) -> Column:
    """Bytes to standard padded base64 on one line (Spark's encoder wraps at 76)."""
    return F.regexp_replace(F.base64(_col(col)), r"[\r\n]", "")


def decode_payload(col) -> Column:
    """Base64 text back to bytes; an invalid payload gives NULL rather than an error."""
    return F.try_to_binary(_col(col), F.lit("base64"))


def fit_within(width, height, max_w: int = 800, max_h: int = 800) -> tuple[Column, Column]:
    """Target size that fits max_w x max_h keeping the aspect ratio; never enlarges.

    The scale is computed in double precision and the product truncated, then
    clamped to at least one pixel (1078x100 gives 799x74, 5000x1 gives 800x1).
    """
    w, h = _col(width).cast("double"), _col(height).cast("double")
    fits = (w <= max_w) & (h <= max_h)
    s = F.least(F.lit(float(max_w)) / w, F.lit(float(max_h)) / h)
    tw = F.when(fits, w).otherwise(F.greatest(F.floor(w * s), F.lit(1)))
    th = F.when(fits, h).otherwise(F.greatest(F.floor(h * s), F.lit(1)))
    return tw.cast("int"), th.cast("int")
