import pytest

from gleaner.plans import accounts
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_region_balance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(accounts.region_balance_mean(spark, data_dir), data_dir, accounts.REGION_BALANCE_SQL)


def test_known_values(spark, data_root):
    got = {r.r_name: round(r.mean_balance, 4) for r in accounts.region_balance_mean(spark, f"{data_root}/sf0.01").collect()}
    assert got == {"AFRICA": 4403.2224, "AMERICA": 4561.0998, "ASIA": 4267.1336, "EUROPE": 4508.5493,
                   "MIDDLE EAST": 4746.9898}
