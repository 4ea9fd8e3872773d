"""Tests for directory listing and cleanup of intermediate data."""

import os

from py4j.protocol import CALL_COMMAND_NAME

from retailflow.runtime import durable, releasing_scratch
from retailflow.sources.files import FileEntry, FileSystemClient
from tests.support import list_checkpoints

SPECIAL_FILE_NAMES = [
    "a b.csv",
    "_hidden",
    ".dot",
    "é,字",
    "100%25",
    "x?y#z",
    "two\nlines",
    "cell=1-0-0",
]


def test_list_names_preserves_special_characters(spark, tmp_path):
    fs = FileSystemClient(spark)
    assert fs.list_names(str(tmp_path)) == fs.list_names(str(tmp_path / "absent")) == []
    for name in SPECIAL_FILE_NAMES:
        (tmp_path / name).touch()
    (tmp_path / "at 10:30").mkdir()
    assert sorted(fs.list_names(str(tmp_path))) == sorted(
        [*SPECIAL_FILE_NAMES, "at 10:30"]
    )


def test_list_files_returns_sizes_and_modification_times(spark, tmp_path):
    (tmp_path / "inner" / "empty").mkdir(parents=True)
    names = [*SPECIAL_FILE_NAMES, "inner/deep.csv"]
    entries = [
        FileEntry(name, n, 1_700_000_000_000 + 1000 * n) for n, name in enumerate(names)
    ]
    for name, size, mtime_ms in entries:
        (tmp_path / name).write_bytes(b"x" * size)
        os.utime(tmp_path / name, (0, mtime_ms // 1000))
    fs = FileSystemClient(spark)
    assert sorted(fs.list_files(str(tmp_path))) == sorted(entries[:-1])
    assert sorted(fs.list_files(str(tmp_path), recursive=True)) == sorted(entries)
    assert list(fs.list_files(str(tmp_path / "absent"))) == []


def test_list_files_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    for i in range(500):
        (tmp_path / f"{i}.csv").touch()
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command

    def send_command_spy(command, *args, **kwargs):
        commands.append(command)
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    assert len(list(FileSystemClient(spark).list_files(str(tmp_path)))) == 500
    assert 0 < sum(command.startswith(CALL_COMMAND_NAME) for command in commands) < 50


def test_result_checkpoint_is_retained_until_outer_scope_exits(spark):
    initial_checkpoints = list_checkpoints(spark)
    with releasing_scratch():
        with releasing_scratch() as retain:
            result_df = retain(durable(spark.range(5)).where("id > 1"))
        assert (
            result_df.count() == 3
            and len(list_checkpoints(spark) - initial_checkpoints) == 1
        )
    assert list_checkpoints(spark) <= initial_checkpoints
