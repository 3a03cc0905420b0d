from talentloom.cli import main

main()
