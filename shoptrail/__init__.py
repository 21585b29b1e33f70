"""Link a web shop's clickstream to its orders, on Spark."""
