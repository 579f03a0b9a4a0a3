"""A staged commit protocol that leaves published output unchanged if a write fails.

Spark's overwrite mode deletes everything at a path before the new files exist. This module writes
them to a hidden staging folder first. A commit then records the added and replaced files and
renames them. If a job fails between renames, the next job to open the target completes the commit.

Only files listed by an earlier commit are replaced. Files from earlier runs are never deleted:
they are archived under ``_superseded``, which readers skip. A target has one writer at a time.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from dockflow.storage.files import Folder, ManagedFiles, ManagedFolder

_COMMIT_METADATA_FILE = "_published.json"
_PENDING_COMMIT_FILE = "_publishing.json"
_STAGING_DIR = "_staged"
_SUPERSEDED_DIR = "_superseded"


def read_commit_metadata(spark: SparkSession, path: str) -> dict:
    """Return the latest commit metadata, or an empty dict. Read-only, so safe for any reader."""
    folder = Folder(spark, path)
    if folder.holds(_PENDING_COMMIT_FILE):
        raise RuntimeError(
            f"{path} is being replaced; if its job has stopped, run that again"
        )
    return (
        folder.read_json(_COMMIT_METADATA_FILE)
        if folder.holds(_COMMIT_METADATA_FILE)
        else {}
    )


def published_files(spark: SparkSession, path: str) -> list[str]:
    """Return the full paths of the files in the latest commit at ``path``."""
    names = read_commit_metadata(spark, path).get("files", [])
    return [f"{str(path).rstrip('/')}/{name}" for name in names]


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List superseded versions and uncommitted staging folders for the owner to clean up."""
    target = Folder(spark, path)
    archive = Folder(spark, f"{path}/{_SUPERSEDED_DIR}")
    entries = [] if target.holds(_PENDING_COMMIT_FILE) else target.names()
    orphaned = [
        f"{target.path}/{name}" for name in entries if name.startswith(_STAGING_DIR)
    ]
    return [f"{archive.path}/{name}" for name in archive.names()] + orphaned


class OutputFolder:
    """A target folder opened for writing. Opening it completes any interrupted commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = ManagedFiles(spark, path)
        self.path = self._folder.path
        if self._folder.holds("_versions"):
            raise ValueError(
                f"{path} has the versioned layout of dockflow 0.1; use a new target"
            )
        if self._folder.holds(_PENDING_COMMIT_FILE):
            self._switch(self._folder.read_json(_PENDING_COMMIT_FILE), is_own=False)
        self.record = read_commit_metadata(spark, self.path)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self.record.get("version", 0)

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self.version > 0

    @property
    def files(self) -> list[str]:
        """The relative paths of the data files in the current version."""
        return self.record.get("files", [])

    @property
    def notes(self) -> dict:
        """Custom metadata committed with the data, such as the writer's progress."""
        return self.record.get("notes", {})

    @contextmanager
    def staging(self) -> Iterator[ManagedFolder]:
        """Yield a hidden staging folder for :meth:`commit`, deleting uncommitted files on exit."""
        folder = ManagedFolder(self.spark, self.path, _STAGING_DIR)
        try:
            yield folder
        finally:
            if not self._folder.holds(_PENDING_COMMIT_FILE):
                folder.remove()

    def commit(
        self,
        staged: ManagedFolder | None = None,
        notes: dict | None = None,
        keep: Collection[str] = (),
        **extra_metadata: object,
    ) -> None:
        """Publish the ``staged`` files, replacing all current :attr:`files` not listed in ``keep``.

        ``notes`` and ``extra_metadata`` update the existing values in the same commit.
        """
        new_files = staged.data_files() if staged else []
        if (
            read_commit_metadata(self.spark, self.path).get("version", 0)
            != self.version
        ):
            raise FileExistsError(f"{self.path} was written by another job")
        self._check_subfolders(new_files)
        metadata = {
            **self.record,
            **extra_metadata,
            "version": self.version + 1,
            "committed_at": datetime.now(timezone.utc).isoformat(),
            "notes": {**self.notes, **(notes or {})},
            "files": [*keep, *new_files],
            "replaced": sorted(set(self.files).difference(keep)),
            "staged_in": staged and staged.name,
        }
        self._folder.create_json(_PENDING_COMMIT_FILE, metadata)
        self._switch(metadata, is_own=True)
        self.record = metadata

    def _check_subfolders(self, new_files: list[str]) -> None:
        """Reject writes to untracked subfolders with data, as they would modify another table."""
        new_entries, tracked_entries = (
            {name.split("/")[0] for name in names} for names in (new_files, self.files)
        )
        for name in new_entries.difference(tracked_entries, new_files):
            if self._folder.data_files(f"{name}/"):
                raise FileExistsError(f"{self.path}/{name} was not written by dockflow")

    def _switch(self, metadata: dict, is_own: bool) -> None:
        """Apply a commit's pending renames, removing old files first to avoid duplicate data."""
        folder = self._folder
        staging_prefix = f"{metadata['staged_in']}/"
        staged_files = (
            folder.data_files(staging_prefix) if metadata["staged_in"] else []
        )
        pending_renames = {
            path.removeprefix(staging_prefix): path for path in staged_files
        } | {_COMMIT_METADATA_FILE: _PENDING_COMMIT_FILE}
        published = set(metadata["files"]).difference(pending_renames)
        for name in [*metadata["replaced"], _COMMIT_METADATA_FILE]:
            if (
                name not in published
                and folder.holds(name)
                and not folder.withdraw(name)
            ):
                folder.rename(
                    name, f"{_SUPERSEDED_DIR}/{metadata['version'] - 1:08d}/{name}"
                )
        for name, path in pending_renames.items():
            (folder.place if is_own else folder.rename)(path, name)
