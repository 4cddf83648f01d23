"""Reading text folders: offsets and line ends against a plain reading of the bytes. All files are made up."""

import os
import re

import pytest

from tests.conftest import rows
from wicker.sources.text_folder import read_text_folder

FILES = {
    "plain.txt": b"a\nbb\n\nccc\n",
    "windows.txt": b"a\r\n\r\nb \r\n",
    "mixed.txt": "é\rb\n\r\n\rlast\r\rend".encode(),
    "open end.txt": b"one\ntwo",
    "marked.txt": b"\xef\xbb\xbfa\nb\n",
    "marked open.txt": b"\xef\xbb\xbfa\nb",
    "empty.txt": b"",
    "sub/deep.txt": b"\tx\t\n",
}


def plain_lines(content: bytes):
    for match in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|\Z)", content):
        if match.start() < len(content):
            yield match.start(), match.group(1).decode()


@pytest.mark.parametrize("split_bytes", ["134217728", "16"])
def test_offsets_and_line_ends(spark, tmp_path, split_bytes):
    files = {**FILES, "long.txt": "".join(f"zeile {i} ü\n" * (i % 3) + "\r" * (i % 2) for i in range(60)).encode()}
    for name, content in files.items():
        os.makedirs(os.path.dirname(tmp_path / name), exist_ok=True)
        (tmp_path / name).write_bytes(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = rows(read_text_folder(spark, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    names = {name.replace(" ", "%20"): name for name in files}
    got = sorted((names[path.split(f"{tmp_path.name}/")[1]], at, value) for path, at, value in got)
    assert got == sorted((name, at, value) for name, content in files.items() for at, value in plain_lines(content))
