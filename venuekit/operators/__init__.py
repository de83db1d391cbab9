"""DataFrame -> DataFrame steps. Each one is a projection, aggregation or join
expressed with built-in Spark functions so Catalyst can fuse, prune and push
them down."""
