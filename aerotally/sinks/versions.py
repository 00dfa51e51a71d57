"""Version manifests that list the folders making up a table."""

import json
import time
from collections import deque
from dataclasses import asdict, dataclass, field

from aerotally.filesystem import FileSystem
from aerotally.workspace import unique_name


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``batches`` maps each writer to its last committed batch ID.

    ``changes`` lists pending change folders, which the ``resolve`` query merges into ``folders``.
    """

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    definition: dict = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    resolve: str | None = None


class VersionLog:
    """The commit log of the table at ``root``. Assumes a single writer at a time.

    A long-running writer deletes its own manifests and folders once they have been superseded
    for ``retention_seconds``. Files written by earlier runs are never deleted.
    """

    def __init__(self, files: FileSystem, root: str, retention_seconds: float) -> None:
        self._files = files
        self._root = root
        self._retention_seconds = retention_seconds
        self._own: set[str] = set()
        self._retired: deque[tuple[float, str]] = deque()

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if the table was never written."""
        manifests = [
            n
            for n in self._files.names(f"{self._root}/_versions")
            if n.endswith(".json")
        ]
        if not manifests:
            return Version()
        return Version(
            **json.loads(
                self._files.read_text(f"{self._root}/_versions/{manifests[-1]}")
            )
        )

    def commit(self, version: Version, new_folders: list[str]) -> None:
        """Commit ``version``. ``new_folders`` lists the folders the caller has just written."""
        manifest_path = f"_versions/{version.number:012d}.json"
        temp_path = f"{self._root}/_versions/{unique_name('draft')}"
        self._files.publish_text(
            f"{self._root}/{manifest_path}", json.dumps(asdict(version)), temp_path
        )

        now = time.monotonic()
        parents = (folder.partition("/")[0] for folder in version.folders)
        superseded = self._own.difference(version.folders, version.changes, parents)
        self._retired.extend((now, path) for path in superseded)
        self._own = (self._own - superseded) | {manifest_path, *new_folders}
        while self._retired and now - self._retired[0][0] >= self._retention_seconds:
            self._files.remove(f"{self._root}/{self._retired.popleft()[1]}")
