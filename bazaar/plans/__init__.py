"""The online-retail warehouse composed from the generic operators."""
