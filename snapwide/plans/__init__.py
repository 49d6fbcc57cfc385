"""Jobs built from the operators: the client-position build, its reports,
its table operations and its exports."""
