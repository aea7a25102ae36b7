"""Uploads that are corrected or withdrawn leave the statistics of what is loaded now."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same, duck, duck_rows, rows

from pickwise import schemas
from pickwise.plans import  uploads


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawal_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables beside the test data")
    assert_same(rows(uploads.withdraw_upload(spark, tables), ["productId", "count", "avg"]),
                duck_rows(duck(tables), uploads.WITHDRAW_UPLOAD_SQL))
