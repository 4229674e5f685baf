"""Column expressions: parsers, decoders and key builders."""
