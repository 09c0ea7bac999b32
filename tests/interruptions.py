"""Run a streaming job with a simulated crash immediately after each batch commit."""

from collections.abc import Callable
from pathlib import Path

from pyspark.errors import StreamingQueryException

from rotorlake.sources.versioned import VersionedTable
from rotorlake.workspace import Workspace

_INTERRUPTION_MESSAGE = "interrupted by the test"


class _FailingTable(VersionedTable):
    def commit(self, base, *args, **kwargs):
        version = super().commit(base, *args, **kwargs)
        if version.last_batches != base.last_batches:
            raise RuntimeError(_INTERRUPTION_MESSAGE)
        return version


class _FailingWorkspace(Workspace):
    def versioned(self, table):
        return _FailingTable(**vars(super().versioned(table)))

    def state(self, name):
        return _FailingTable(**vars(super().state(name)))


def uncommit_last_batch(workspace: Workspace, stream_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the sink write."""
    commits_dir = (
        Path(workspace.progress_folder(stream_name).removeprefix("file:")) / "commits"
    )
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def run_with_interruptions[Result](
    workspace: Workspace, job: Callable[[Workspace], Result]
) -> Result:
    """Restart `job` after each injected failure until it completes."""
    n_interruptions = 0
    while True:
        try:
            result = job(_FailingWorkspace(**vars(workspace)))
        except StreamingQueryException as error:
            n_interruptions += 1
            if _INTERRUPTION_MESSAGE not in str(error):
                raise
        else:
            assert n_interruptions, "the job committed no batch"
            return result
