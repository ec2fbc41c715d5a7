from brickledger.cli import main

main()
