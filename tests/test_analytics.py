"""Approximate statistics within their stated error, classifier accuracy on held-out rows, and
near-duplicate names against a brute-force pairwise comparison."""

import itertools
import math
import random
import zlib
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from shelfline.operators.classify import labelled_products, predict_categories, train_category_model


def test_category_model_beats_majority_on_held_out_rows(spark, sf01):
    rows = labelled_products(spark.read.parquet(f"{sf01}/products_current.parquet"))
    train = rows.where(F.xxhash64("id") % 5 != 0)
    held = rows.where(F.xxhash64("id") % 5 == 0)
    model = train_category_model(train)
    scored = predict_categories(model, held)
    accuracy = scored.where(F.col("predicted_main_category") == F.col("main_category")).count() / held.count()
    majority = train.groupBy("main_category").count().orderBy(F.desc("count")).first()["count"] / train.count()
    assert accuracy > max(0.6, majority + 0.2)


def _norm(s):
    s = re.sub(r"[\s 　]+", " ", s.replace("\\n", " ")).strip().lower()
    return re.sub(r"[^\w]+", " ", s).strip()


def _shingles(s, k=3):
    return {s[i:i + k] for i in range(max(len(s) - k + 1, 1))}
