"""topicflow: classify and analyse image posts with Spark.

Curation (filter, deduplicate, enrich, archive), classification (train,
evaluate, score), streaming (decode, score, upsert) and dashboard reports
(term clouds, topic share, timelines), on the DataFrame, MLlib and Structured
Streaming APIs.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run inside tasks (pandas UDFs, media
# backends) are shipped by value with each job, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
