"""Tests for scene downloads. The archive, its URL and the credentials are fake."""

import io
import urllib.error
import urllib.request
from unittest.mock import Mock

import pytest

from cropweave.jobs import download
from cropweave.jobs.download import download_report, download_scenes, fetch_missing
from cropweave.sources.archive import (
    FetchError,
    FolderArchive,
    HttpArchive,
    open_archive,
)
from tests.support import plain
from tests.support.tables import (
    assert_same_rows,
    read_file_contents,
    read_rows,
    collect_rows,
    write_folder,
)


def make_faulty_archive(data_dir, folder):
    """Build an archive mirror that injects faults. Connection failures occur mid-transfer."""
    mirror = FolderArchive(
        write_folder(folder, read_file_contents(data_dir, "scene_files"))
    )
    faults = {
        (f["path"], f["attempt"]): f["status"]
        for f in read_rows(data_dir, "archive_faults")
    }

    class FaultyArchive:
        def fetch(self, path, request_no):
            if (path, request_no) in faults:
                if faults[path, request_no] is None:
                    yield b"half a file"
                raise FetchError(faults[path, request_no], "made-up fault")
            yield from mirror.fetch(path, request_no)

    return FaultyArchive()


def snapshot_files(folder):
    files = (
        path
        for path in folder.rglob("*")
        if path.is_file() and "_requests" not in path.parts
    )
    return {
        str(f.relative_to(folder)): (f.read_bytes(), f.stat().st_mtime_ns)
        for f in files
    }


def test_second_run_fetches_only_missing_scenes(spark, data_dir, tmp_path):
    masks_dir = write_folder(
        tmp_path / "masks", read_file_contents(data_dir, "mask_files")
    )
    intervals = [
        row["interval_no"] for row in read_rows(data_dir, "composite_intervals")
    ]
    archive = make_faulty_archive(data_dir, tmp_path / "archive")
    scenes_dir = tmp_path / "scenes"
    scene_files = read_file_contents(data_dir, "scene_files")
    log = list(plain.simulate_downloads(data_dir, n_runs=2))

    before = {}
    for run_no in (1, 2):
        result = collect_rows(
            download_scenes(spark, masks_dir, intervals, archive, str(scenes_dir))
        )
        assert all(
            (row.pop("error") is None) == (row["status"] == 200) for row in result
        )
        assert_same_rows(result, [entry for entry in log if entry["run_no"] == run_no])
        after = snapshot_files(scenes_dir)
        fetched = [
            e["path"] for e in log if e["status"] == 200 and e["run_no"] <= run_no
        ]
        assert {path: data for path, (data, _) in after.items()} == {
            p: scene_files[p] for p in fetched
        }
        assert before.items() <= after.items()
        before = after

    assert_same_rows(
        download_report(spark, str(scenes_dir)).drop("error"),
        plain.summarise_downloads(log),
    )


def test_interrupted_run_preserves_completed_requests(spark, tmp_path):
    contents = {f"{n}.tif": b"image" for n in range(6)}
    scenes_dir = f"{tmp_path}/scenes"
    mirror = FolderArchive(write_folder(tmp_path / "archive", contents))
    request_log = tmp_path / "asked"

    class CrashingArchive:
        def fetch(self, path, request_no):
            with request_log.open("a") as log:
                print(path, file=log)
            if len(request_log.read_text().split()) == 5:
                raise RuntimeError("made-up stop")
            yield from mirror.fetch(path, request_no)

    required_df = spark.createDataFrame([(path,) for path in contents], "path string")
    with pytest.raises(Exception, match="made-up stop"):
        fetch_missing(required_df, CrashingArchive(), scenes_dir, connections=1)
    assert (
        fetch_missing(required_df, CrashingArchive(), scenes_dir, connections=1).count()
        == 2
    )
    report = download_report(spark, scenes_dir).collect()
    assert sorted(row.stored_in_run for row in report) == [1, 1, 1, 1, 2, 2]
    assert len(request_log.read_text().split()) == 7


def test_task_retry_does_not_repeat_requests(tmp_path):
    mirror = Mock(
        wraps=FolderArchive(write_folder(tmp_path / "archive", {"held.tif": b"image"}))
    )
    run = download._Run.begin(mirror, f"{tmp_path}/scenes", tries=2)
    first, retried = (
        [run.obtain(path) for path in ("held.tif", "absent.tif")] for _ in range(2)
    )
    assert first == retried and [attempts[-1]["status"] for attempts in retried] == [
        200,
        404,
    ]
    assert mirror.fetch.call_count == 2


class FakeResponse(io.BytesIO):
    def __init__(self, body, content_length):
        super().__init__(body)
        self.headers = {"Content-Length": str(content_length)}


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a function that stubs ``urlopen`` and returns the list of captured requests."""

    def patch_urlopen(outcome):
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            if isinstance(outcome, Exception):
                raise outcome
            return outcome

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requests

    return patch_urlopen


def test_credentials_are_sent_without_leaking_to_redirects_or_repr(answer_with):
    requests = answer_with(FakeResponse(b"image", 5))
    archive = HttpArchive("https://archive.invalid/v1/", lambda: ("someone", "made-up"))
    assert b"".join(archive.fetch("17S/051W_17S/666.tif", 1)) == b"image"
    assert requests[0].full_url == "https://archive.invalid/v1/17S/051W_17S/666.tif"
    assert requests[0].unredirected_hdrs["Authorization"].startswith("Basic ")
    assert "Authorization" not in requests[0].headers
    assert "credentials" not in repr(archive)


def test_reads_host_credentials_from_netrc(spark, tmp_path, monkeypatch):
    archive = open_archive(spark, "https://archive.invalid/v1")
    monkeypatch.setenv("HOME", str(tmp_path))
    assert archive.credentials() is None
    (tmp_path / ".netrc").touch(mode=0o600)
    (tmp_path / ".netrc").write_text(
        "machine archive.invalid login someone password made-up"
    )
    assert archive.credentials() == ("someone", "made-up")


@pytest.mark.parametrize(
    ("outcome", "status"),
    [
        (urllib.error.HTTPError("https://archive.invalid", 503, "busy", {}, None), 503),
        (urllib.error.URLError("refused"), None),
        (TimeoutError(), None),
        (FakeResponse(b"ima", 5), None),
    ],
)
def test_distinguishes_http_errors_from_connection_failures(
    answer_with, outcome, status
):
    answer_with(outcome)
    with pytest.raises(FetchError) as exc_info:
        list(HttpArchive("https://archive.invalid").fetch("666.tif", 1))
    assert exc_info.value.status == status
