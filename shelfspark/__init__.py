"""Build, load, audit and analyse a consumer-goods retail warehouse on Spark."""
