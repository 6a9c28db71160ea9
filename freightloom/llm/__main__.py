from freightloom import catalog, cli

if __name__ == "__main__":
    cli.main(jobs=catalog.get_public_functions("freightloom.llm.jobs"))
