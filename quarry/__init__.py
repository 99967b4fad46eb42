"""quarry: batch and streaming analytics on Spark DataFrames.

Three families of jobs share this package:

* corpus terms: wiki XML dump records -> valid pages -> latest revision per
  page -> sentences, tokens and lemmas -> term and document frequencies;
* traffic clustering: comma-separated connection records -> 38 numeric
  features -> standardisation -> k-means fits and scores;
* cover classification: comma-separated survey records -> labelled points
  with two categorical features -> keyed split -> decision trees.

Every operator is a function over DataFrames. Jobs that land or merge data
(``quarry.plans``) and continuous jobs (``quarry.streaming``) are built from
the same operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
