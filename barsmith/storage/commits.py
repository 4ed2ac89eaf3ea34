"""A commit log that makes changes across multiple directories atomic.

A job first writes its files to a staging directory with Spark. It then publishes a small commit
file listing the files to remove from and add to the tables, and moves them. If the job is
interrupted, the next process to open the store completes the moves. A store supports only one
writer at a time.

A replaced file is deleted only by the run that wrote it. Files from earlier runs are archived under
`_retired`, where they are not visible to table readers.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from barsmith.storage.files import Folder

RETIRED_DIR = "_retired"


@dataclass(frozen=True)
class Commit:
    """A commit log entry: the existing tables, job metadata, and the files removed and added."""

    version: int = 0
    tables: list[str] = field(default_factory=list)
    notes: dict[str, object] = field(default_factory=dict)
    staging: str | None = None
    leaving: list[str] = field(default_factory=list)
    entering: dict[str, str] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"_commits/{self.version:012d}.json"


class CommitRecord:
    """Tracks the latest commit in a store's directory and publishes new commits."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._finished = Commit()
        self._made_here: set[str] = set()
        self._lock = threading.RLock()

    def latest(self) -> Commit:
        """Return the latest commit, completing its file moves if they were interrupted."""
        with self._lock:
            commit_files = self._folder.glob("_commits/*.json")
            if not commit_files:
                return Commit()
            if commit_files[-1] != self._finished.file_name:
                commit = Commit(**json.loads(self._folder.read_text(commit_files[-1])))
                if self._folder.exists(commit.staging):
                    self._carry_out(commit)
                self._finished = commit
            return self._finished

    def publish(self, commit: Commit, new_files: Iterable[str]) -> None:
        """Write a commit that adds `new_files` to the tables, then apply it."""
        with self._lock:
            if self.latest().version != commit.version - 1:
                raise RuntimeError(
                    f"another job wrote to {self._folder.path} in the meantime"
                )
            self._made_here.update([commit.file_name, commit.staging, *new_files])
            self._folder.publish_text(commit.file_name, json.dumps(asdict(commit)))
            self._carry_out(commit)
            self._finished = commit

    def _carry_out(self, commit: Commit) -> None:
        for path in commit.leaving:
            self._retire(path)
        for staged_path, path in commit.entering.items():
            self._folder.move(staged_path, path)
        self._retire(commit.staging)

    def _retire(self, path: str) -> None:
        if path in self._made_here:
            self._folder.delete(path)
            self._made_here.remove(path)
        else:
            self._folder.move(path, f"{RETIRED_DIR}/{path}")
