"""Folders of input tables that tests read, under ``TEST_DATA_DIR``."""

import os


def data_dir(name: str) -> str:
    """A folder of input tables under ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


FOLDERS = [f for f in os.environ.get("TEST_FOLDERS", "sf0.001,odd").split(",") if f]
