from talentloom.cli import main
from talentloom.llm import queries

main(modules=[queries])
