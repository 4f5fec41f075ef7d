"""Tests that every query in the catalog is documented."""

import pytest

from seismark.plans.catalog import discover_queries


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
