"""Structured Streaming jobs over the change logs and the app log.

Sources are file streams here (a landing folder, or a glob naming one
file); a deployment reads the same records from a message bus. Every job is
checkpointed and written so that a replayed micro-batch changes nothing.
"""


def stream_path(path: str) -> str:
    """A file-stream path for a table given as a folder or as one file.

    File streams list a folder or a glob; a one-file table is turned into a
    glob that matches exactly that file.
    """
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    return path[:-1] + f"[{path[-1]}]"
