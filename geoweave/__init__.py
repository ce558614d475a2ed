"""geoweave: resolve free-text message locations to places with Spark DataFrame plans."""
