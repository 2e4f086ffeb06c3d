"""callscope: Spark-native analytics over business-call records.

Calls, transcript sentences and attendance events are read into DataFrames;
each call is labelled with a call type and a business theme by ordered,
auditable rules; themes are checked with text vectors and clustering;
supplied sentiment is cross-checked with a valence lexicon and trended; and
account health, talk-time balance and incident impact are reported.  Every
step is a DataFrame-in, DataFrame-out function, so steps compose with
``DataFrame.transform`` and Catalyst plans the whole chain.
"""

from callscope.config import CallConfig, DEFAULT_CONFIG

__all__ = ["CallConfig", "DEFAULT_CONFIG"]
