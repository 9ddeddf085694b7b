"""Crash-safe file replacement through a staging directory.

Overwriting Parquet in place deletes the old files before the new ones are durable. Instead, new
data is written once to a staging directory and moved into place only when complete. Marker files
track progress, so the next writer can resume an interrupted swap.

Nothing is deleted. Replaced files are archived under ``_replaced``, so a bad load can be rolled
back until a storage lifecycle rule expires them.
"""

import datetime as dt
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from skyledger.sources.folders import Folder

log = logging.getLogger(__name__)

_STAGED = "_staged"
_REPLACED = "_replaced"
_NEW = "new"

# Marker files, in order: the paths to replace; new data fully written; old data moved out.
_REPLACES = "_REPLACES"
_WRITTEN = "_WRITTEN"
_CLEARED = "_CLEARED"


@contextmanager
def staged(target: Folder, replaced: Sequence[str]) -> Iterator[Folder]:
    """Yield a staging directory to write to.

    On success, move the relative paths in ``replaced`` out of ``target`` and the staged files in.
    """
    staging_dir = _staging_root(target) / _unique_name()
    yield staging_dir / _NEW
    staging_dir.mark(_REPLACES, "\n".join(replaced))
    staging_dir.mark(_WRITTEN)
    _swap_in(staging_dir, target)


def list_pending_swaps(target: Folder) -> list[Folder]:
    """List staging directories whose swap is unfinished, ignoring partially written ones."""
    staging_root = _staging_root(target)
    return [
        staging_root / name
        for name in staging_root.names()
        if (staging_root / name / _WRITTEN).exists()
    ]


def recover_pending_swaps(target: Folder) -> None:
    """Complete swaps left by an interrupted writer. Only the table's single writer may call this."""
    for staging_dir in list_pending_swaps(target):
        log.warning("finishing the stopped write %s", staging_dir.path)
        _swap_in(staging_dir, target)


def _swap_in(staging_dir: Folder, target: Folder) -> None:
    if not (staging_dir / _CLEARED).exists():
        backup_dir = staging_dir / f"old-{_unique_name()}"
        backup_dir.create()
        for name in staging_dir.read_mark(_REPLACES).splitlines():
            if (old_path := target / name).exists():
                old_path.move_to(backup_dir / name.replace("/", "+"))
        staging_dir.mark(_CLEARED)
    target.create()
    for name in (staging_dir / _NEW).names():
        if not name.startswith(("_", ".")):
            (staging_dir / _NEW / name).move_to(target / name)
    archive_dir = target.parent / f"{_REPLACED}/{target.name}"
    archive_dir.create()
    staging_dir.move_to(archive_dir / _unique_name())


def _staging_root(target: Folder) -> Folder:
    return target.parent / f"{_STAGED}/{target.name}"


def _unique_name() -> str:
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
