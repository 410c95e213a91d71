"""Straightforward single-machine versions of the history features, used only
as test oracles on small folders."""

from __future__ import annotations

import pandas as pd

from tests.test_prior import exact_fit

KEYS = ["user_id", "item_id", "item_brand_id", "second_cate", "shop_id"]


def load(path: str) -> pd.DataFrame:
    lab = pd.read_parquet(f"{path}/click_log.parquet").drop_duplicates("instance_id")
    lab["split"] = "train"
    test = pd.read_parquet(f"{path}/test_clicks.parquet")
    test["split"] = "test"
    test["is_trade"] = pd.NA
    df = pd.concat([lab, test], ignore_index=True)
    df["dd"] = df["context_timestamp"] // 86400
    df["hour"] = (df["context_timestamp"] % 86400) // 3600
    second = df["item_category_list"].str.split(";").str[1]
    df["second_cate"] = pd.to_numeric(second, errors="coerce").fillna(-1).astype("int64")
    return df


def expanding(df: pd.DataFrame, key: str, days=None) -> dict[int, float]:
    """instance_id -> smoothed rate of ``key`` over earlier labelled days."""
    lab = df[df.split == "train"]
    out = {}
    priors = {}
    for d in sorted(df.dd.unique()):
        hist = lab[lab.dd < d].groupby(key)["is_trade"].agg(["size", "sum"])
        if len(hist) == 0:
            continue
        priors[d] = exact_fit(list(zip(hist["size"], hist["sum"])))
        rows = df[df.dd == d]
        for iid, k in zip(rows.instance_id, rows[key]):
            if k in hist.index:
                n, c = hist.loc[k, "size"], hist.loc[k, "sum"]
                a, b = priors[d][0], priors[d][1]
                out[iid] = (c + a) / (n + a + b)
            else:
                out[iid] = -1.0
    for iid in df.instance_id:
        out.setdefault(iid, -1.0)
    return out


def trailing(df: pd.DataFrame, key: str, span: int) -> dict[int, float]:
    lab = df[df.split == "train"]
    first = lab.dd.min()
    out = {}
    for d in sorted(df.dd.unique()):
        rows = df[df.dd == d]
        if d < first + span:
            out.update({i: -1.0 for i in rows.instance_id})
            continue
        hist = lab[(lab.dd >= d - span) & (lab.dd <= d - 1)].groupby(key)["is_trade"].agg(
            ["size", "sum"])
        prior = exact_fit(list(zip(hist["size"], hist["sum"]))) if len(hist) else None
        for iid, k in zip(rows.instance_id, rows[key]):
            if prior is not None and k in hist.index:
                n, c = hist.loc[k, "size"], hist.loc[k, "sum"]
                out[iid] = (c + prior[0]) / (n + prior[0] + prior[1])
            else:
                out[iid] = -1.0
    return out
