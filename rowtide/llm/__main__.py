from rowtide.cli import main
from rowtide.llm import queries

main(modules=[queries])
