"""Test the shared storage used for memory-mapped boosting blocks."""

import pickle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from scorewarden import session


def test_create_mounted_folder_returns_none_for_remote_storage(monkeypatch):
    monkeypatch.setattr(session, "shared_folder", lambda _: "hdfs://cluster/scratch")
    assert session.create_mounted_folder(None, "blocks") is None
