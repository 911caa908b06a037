"""Jobs that load the inputs and transform them into model features."""
