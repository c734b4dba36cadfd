import pytest

from sparkrelay.operators.archive import filesystem_for


@pytest.mark.parametrize("uri, kind, path", [
    ("/data/archive", "LocalFileSystem", "/data/archive"),
    ("file:/data/archive", "LocalFileSystem", "/data/archive"),
    ("file:///data/archive", "LocalFileSystem", "/data/archive"),
    ("s3://bucket/archive?region=eu-west-1", "S3FileSystem", "bucket/archive"),
    ("s3a://bucket/archive?region=eu-west-1", "S3FileSystem", "bucket/archive"),
])
def test_storage_of_each_scheme(uri, kind, path):
    fs, inside = filesystem_for(uri)
    assert (type(fs).__name__, inside) == (kind, path)
