from supplyscore.cli import main

main()
