import os

import pytest

from reachlab.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[*]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


SHAPE = "array<array<array<struct<x:double,y:double>>>>"


def floats(shape):
    """Coordinates as floats, as the shape type requires."""
    if shape is None:
        return None
    return [[[(float(x), float(y)) for x, y in ring] for ring in poly] for poly in shape]


def square(x0, y0, x1, y1, clockwise=False):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return ring[::-1] if clockwise else ring
