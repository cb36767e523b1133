"""Spark jobs that turn tables of customer reviews into one structured summary per product.

The package is a set of ``DataFrame -> DataFrame`` functions:

* ``sources``   read the review feed, the product-list file, model replies and stored summaries;
* ``operators`` sampling, digests, text statistics, reply validation, pricing and reports;
* ``functions`` column-expression helpers shared by the operators;
* ``plans``     whole runs composed from the operators (model-backed and extractive);
* ``streaming`` Structured Streaming versions of the feed jobs.
"""

from feedback_digest.settings import Defaults

__all__ = ["Defaults"]
