import os

import pytest
from tests.conftest import data_root


def _dirs():
    dirs = [os.path.join(data_root(), "sf0.01")]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        dirs.append(os.path.join(data_root(), "odd"))
    return dirs


@pytest.fixture(params=_dirs(), ids=os.path.basename)
def base(request):
    return request.param


def test_sku_key_rules(spark):
    from batchyard.functions.strings import sku_key
    df = spark.createDataFrame([("plm-00001234 ",), ("PLM-00001234",), ("\tplm-é1",)], "sku string")
    assert [r.k for r in df.select(sku_key("sku").alias("k")).collect()] == \
        ["PLM-00001234", "PLM-00001234", "PLM-é1"]
